SELECT fo_business_unit_id, month, sum(spend) FILTER (csp = 'AWS') AS aws_spend,
       sum(spend) FILTER (csp = 'AZURE') AS azure_spend, sum(spend) FILTER (csp = 'GCP') AS gcp_spend,
       sum(spend) FILTER (csp NOT IN ('AWS', 'AZURE', 'GCP')) AS other_spend, sum(spend) AS total_spend,
       count(*)::INT AS providers, (count(*) FILTER (forecast_flag))::INT AS forecast_providers
FROM {{shared/settled_values}}
GROUP BY ALL
