WITH pairs AS (SELECT root_bu_id, bu_id, count(*) AS pair_rows FROM bu_hierarchy GROUP BY ALL),
listed AS (SELECT fo_business_unit_id FROM business_units)
SELECT 'null_id' AS issue, * FROM pairs WHERE root_bu_id IS NULL OR bu_id IS NULL
UNION ALL
SELECT 'repeated', * FROM pairs WHERE pair_rows > 1
UNION ALL
SELECT 'unlisted_root', * FROM pairs WHERE root_bu_id IS NOT NULL AND root_bu_id NOT IN (FROM listed)
UNION ALL
SELECT 'unlisted_member', * FROM pairs WHERE bu_id IS NOT NULL AND bu_id NOT IN (FROM listed)
UNION ALL
SELECT 'excluded_root', pairs.* FROM pairs JOIN business_units ON root_bu_id = fo_business_unit_id
WHERE is_all_bu IS DISTINCT FROM true AND coalesce(is_unallocated_bu, true)
UNION ALL
SELECT 'no_self_pair', fo_business_unit_id, fo_business_unit_id, 0 FROM {{shared/receiving_units}}
WHERE fo_business_unit_id NOT IN (SELECT bu_id FROM pairs WHERE root_bu_id = bu_id)
