-- Placement codes seen together with package codes, with row counts and date span.
SELECT advertiser, substr(package, 1, 6) AS package_code, substr(placement, 1, 6) AS p_code,
       count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM adserver_daily WHERE placement IS NOT NULL AND package IS NOT NULL GROUP BY ALL
