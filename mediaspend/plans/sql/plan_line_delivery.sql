-- Weekly delivery of each plan line in whole impressions; lines that share a code split it by their planned totals.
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
           a.impressions, a.completions, v.billable
    FROM ad_w a FULL OUTER JOIN ver_w v
      ON a.advertiser = v.advertiser AND a.code IS NOT DISTINCT FROM v.code
     AND a.week_year = v.week_year AND a.week = v.week
),
shares AS (
    SELECT p.source_file, p.sheet, p.plan_row, d.week_year, d.week, p.advertiser, p.code,
           coalesce(d.impressions, 0)::HUGEINT AS n, coalesce(d.billable, 0)::HUGEINT AS b,
           CASE WHEN max(w) OVER same > 0 THEN w ELSE 1 END::HUGEINT AS w
    FROM (SELECT *, substr(name, 1, 6) AS code, CASE WHEN total_planned_cost > 0 THEN round(total_planned_cost * 10000) ELSE 0 END AS w FROM media_plan) p
    JOIN delivery d ON d.advertiser = p.advertiser AND d.code = p.code
    WINDOW same AS (PARTITION BY p.advertiser, p.code)
),
parts AS (
    SELECT *, sum(w) OVER line_week AS total FROM shares WINDOW line_week AS (PARTITION BY advertiser, code, week_year, week)
),
ranked AS (
    SELECT *, n * w // total AS n_whole, b * w // total AS b_whole,
           row_number() OVER (PARTITION BY advertiser, code, week_year, week ORDER BY n * w % total DESC, source_file, sheet, plan_row) AS n_place,
           row_number() OVER (PARTITION BY advertiser, code, week_year, week ORDER BY b * w % total DESC, source_file, sheet, plan_row) AS b_place
    FROM parts
)
SELECT source_file, sheet, plan_row, CAST(week_year AS INTEGER) AS week_year, CAST(week AS INTEGER) AS week, advertiser, code AS p_code,
       CAST(n_whole + CASE WHEN n_place <= n - sum(n_whole) OVER same THEN 1 ELSE 0 END AS BIGINT) AS impressions,
       CAST(b_whole + CASE WHEN b_place <= b - sum(b_whole) OVER same THEN 1 ELSE 0 END AS BIGINT) AS billable_impressions
FROM ranked WINDOW same AS (PARTITION BY advertiser, code, week_year, week)
