SELECT upper(csp) AS csp, business_unit_id AS bu_id, count(*) AS charges,
       (sum(count(*)) OVER (PARTITION BY upper(chargeback.csp)))::BIGINT AS provider_charges
FROM chargeback
WHERE csp IS NOT NULL AND business_unit_id IS NOT NULL
GROUP BY upper(chargeback.csp), business_unit_id
QUALIFY charges >= 0.002 * provider_charges
