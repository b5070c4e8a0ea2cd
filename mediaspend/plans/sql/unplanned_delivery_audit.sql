-- Delivered or verified placement codes that no plan line of the advertiser carries, with volumes and dates.
WITH vd AS (SELECT *, CASE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(date), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN try_strptime(substr(trim(date), 1, 6) || '20' || substr(trim(date), 7, 2), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(date), '%m-%d-%Y')::DATE
    END AS d FROM verification_daily),
u AS (
    SELECT advertiser, substr(placement, 1, 6) AS p_code, impressions, CAST(NULL AS BIGINT) AS billable_impressions, date AS d FROM adserver_daily
    UNION ALL
    SELECT advertiser, substr(placement, 1, 6), CAST(NULL AS BIGINT), billable_impressions, d FROM vd
),
planned AS (SELECT DISTINCT advertiser, substr(name, 1, 6) AS p_code FROM media_plan WHERE name IS NOT NULL)
SELECT advertiser, p_code, coalesce(sum(impressions), 0) AS impressions, coalesce(sum(billable_impressions), 0) AS billable_impressions,
       min(d) AS first_date, max(d) AS last_date
FROM u
WHERE p_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM planned p WHERE p.advertiser = u.advertiser AND p.p_code = u.p_code)
GROUP BY ALL
