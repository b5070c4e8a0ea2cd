-- Verified impressions per verification campaign, media property and ordinal week.
WITH vd AS (SELECT *, CASE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(date), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN try_strptime(substr(trim(date), 1, 6) || '20' || substr(trim(date), 7, 2), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(date), '%m-%d-%Y')::DATE
    END AS d FROM verification_daily)
SELECT advertiser, campaign, media_property, CAST(year(d) AS INTEGER) AS week_year, CAST((dayofyear(d) - 1) // 7 + 1 AS INTEGER) AS week,
       sum(billable_impressions) AS billable_impressions, count(DISTINCT placement) AS placements
FROM vd WHERE d IS NOT NULL GROUP BY ALL
