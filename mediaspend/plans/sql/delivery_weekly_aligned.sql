-- Ad-server and verification weekly totals per placement code side by side (strict sums).
WITH ad AS (
    SELECT advertiser, substr(placement, 1, 6) AS p_code, year(date) AS week_year, (dayofyear(date) - 1) // 7 + 1 AS week,
        CASE WHEN count(clicks) = count(*) THEN sum(clicks) END AS clicks,
        CASE WHEN count(impressions) = count(*) THEN sum(impressions) END AS impressions,
        CASE WHEN count(video_completions) = count(*) THEN sum(video_completions) END AS video_completions
    FROM adserver_daily WHERE date IS NOT NULL GROUP BY ALL
),
vd AS (SELECT *, CASE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(date), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN try_strptime(substr(trim(date), 1, 6) || '20' || substr(trim(date), 7, 2), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(date), '%m-%d-%Y')::DATE
    END AS d FROM verification_daily),
ver AS (
    SELECT advertiser, substr(placement, 1, 6) AS p_code, year(d) AS week_year, (dayofyear(d) - 1) // 7 + 1 AS week,
        CASE WHEN count(billable_impressions) = count(*) THEN sum(billable_impressions) END AS billable_impressions
    FROM vd WHERE d IS NOT NULL GROUP BY ALL
)
SELECT coalesce(a.advertiser, v.advertiser) AS advertiser, coalesce(a.p_code, v.p_code) AS p_code,
       CAST(coalesce(a.week_year, v.week_year) AS INTEGER) AS week_year, CAST(coalesce(a.week, v.week) AS INTEGER) AS week,
       a.clicks, a.impressions, a.video_completions, v.billable_impressions,
       a.advertiser IS NOT NULL AS in_adserver, v.advertiser IS NOT NULL AS in_verification
FROM ad a FULL OUTER JOIN ver v
  ON a.advertiser = v.advertiser AND a.p_code IS NOT DISTINCT FROM v.p_code AND a.week_year = v.week_year AND a.week = v.week
