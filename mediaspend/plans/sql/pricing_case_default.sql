-- Nested price per plan line: CPMV on all verified impressions of its placement number, 5 for Flat, else 0.
WITH m AS (SELECT substr(placement, 1, 6) AS code, sum(billable_impressions) AS metric FROM verification_daily GROUP BY 1)
SELECT p.source_file, p.sheet, p.plan_row, p.cost_method, CAST(coalesce(m.metric, 0) AS BIGINT) AS metric,
       CAST(CASE WHEN p.cost_method = 'CPMV' THEN coalesce(m.metric, 0) / 1000 * p.rate
                 WHEN p.cost_method = 'Flat' THEN 5 ELSE 0 END AS DOUBLE) AS price
FROM media_plan p LEFT JOIN m ON m.code = p.placement_number
