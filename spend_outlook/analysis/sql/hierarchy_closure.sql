-- Breadth first: each step adds the pairs that are one link further and have not been reached before.
WITH RECURSIVE links AS {{hierarchy_pairs}},
reached(root_bu_id, bu_id, hops) USING KEY (root_bu_id, bu_id) AS (
    SELECT DISTINCT unit, unit, 0 FROM (SELECT unnest([root_bu_id, bu_id]) AS unit FROM links)
    UNION ALL
    SELECT DISTINCT r.root_bu_id, l.bu_id, r.hops + 1
    FROM reached r JOIN links l ON l.root_bu_id = r.bu_id
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached k WHERE k.root_bu_id = r.root_bu_id AND k.bu_id = l.bu_id)
)
SELECT reached.*, links.bu_id IS NOT NULL AS is_listed FROM reached LEFT JOIN links USING (root_bu_id, bu_id)
