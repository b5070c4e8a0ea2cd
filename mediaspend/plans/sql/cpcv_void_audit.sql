-- CPCV plan line-weeks that price to null under the video report's rules, with the reason.
WITH ad AS (
    SELECT advertiser, substr(placement, 1, 6) AS code,
           year(date) AS week_year, (dayofyear(date) - 1) // 7 + 1 AS week,
           impressions, clicks, video_completions
    FROM adserver_daily
    WHERE date IS NOT NULL
),
ver_dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(date), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN try_strptime(substr(trim(date), 1, 6) || '20' || substr(trim(date), 7, 2), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(date), '%m-%d-%Y')::DATE
    END AS d
    FROM verification_daily
),
ver AS (
    SELECT advertiser, substr(placement, 1, 6) AS code,
           year(d) AS week_year, (dayofyear(d) - 1) // 7 + 1 AS week, billable_impressions
    FROM ver_dated WHERE d IS NOT NULL
),
ad_w AS (
    SELECT advertiser, code, week_year, week,
           CASE WHEN count(impressions) = count(*) THEN sum(impressions) END AS impressions,
           CASE WHEN count(video_completions) = count(*) THEN sum(video_completions) END AS completions,
           true AS has_ad
    FROM ad GROUP BY ALL
),
ver_w AS (
    SELECT advertiser, code, week_year, week,
           CASE WHEN count(billable_impressions) = count(*) THEN sum(billable_impressions) END AS billable
    FROM ver GROUP BY ALL
),
delivery AS (
    SELECT coalesce(a.advertiser, v.advertiser) AS advertiser, coalesce(a.code, v.code) AS code,
           coalesce(a.week_year, v.week_year) AS week_year, coalesce(a.week, v.week) AS week,
           a.impressions, a.completions, v.billable, a.has_ad
    FROM ad_w a FULL OUTER JOIN ver_w v
      ON a.advertiser = v.advertiser AND a.code IS NOT DISTINCT FROM v.code
     AND a.week_year = v.week_year AND a.week = v.week
),
weeks AS (SELECT DISTINCT advertiser, week_year, week FROM delivery),
plan_dated AS (
    SELECT *, substr(name, 1, 6) AS code,
        CASE WHEN regexp_full_match(flight_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_start, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_start, '[0-9]{8}') THEN try_strptime(flight_start, '%Y%m%d')::DATE END AS fs,
        CASE WHEN regexp_full_match(flight_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_end, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_end, '[0-9]{8}') THEN try_strptime(flight_end, '%Y%m%d')::DATE END AS fe,
        CASE WHEN regexp_full_match(month_planned_cost, '[0-9]+(\.[0-9]+)?') THEN CAST(month_planned_cost AS DOUBLE) / 4 END AS own_weekly
    FROM media_plan
),
plan_filled AS (
    SELECT *, abs(((dayofyear(fe) - 1) // 7 + 1) - ((dayofyear(fs) - 1) // 7 + 1)) AS d,
           last_value(own_weekly IGNORE NULLS) OVER (
               PARTITION BY advertiser, source_file, sheet ORDER BY plan_row
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS weekly
    FROM plan_dated
),
plan AS (
    SELECT * FROM plan_filled
),
v AS (
    SELECT p.advertiser, p.supplier, CAST(w.week_year AS INTEGER) AS week_year, CAST(w.week AS INTEGER) AS week,
           p.source_file, p.sheet, p.plan_row, dl.has_ad, dl.completions, dl.completions * p.rate AS price
    FROM plan p
    JOIN weeks w ON p.advertiser = w.advertiser
    LEFT JOIN delivery dl
      ON dl.advertiser = p.advertiser AND dl.code IS NOT DISTINCT FROM p.code
     AND dl.week_year = w.week_year AND dl.week = w.week
    WHERE p.cost_method = 'CPCV'
)
SELECT advertiser, supplier, week_year, week, source_file, sheet, plan_row,
       CASE WHEN has_ad IS NULL THEN 'no_delivery' WHEN completions IS NULL THEN 'null_completions' ELSE 'null_rate' END AS reason
FROM v WHERE price IS NULL
