-- Weekly supplier spend keyed by package code (ad server), placement code (verification)
-- and placement number (plan) by ISO week; CPMV and Free priced, nulls skipped in the sum.
WITH ad AS (
    SELECT advertiser, substr(package, 1, 6) AS code, isoyear(date) AS week_year, weekofyear(date) AS week, impressions
    FROM adserver_daily
    WHERE date IS NOT NULL AND package IS NOT NULL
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
    SELECT advertiser, substr(placement, 1, 6) AS code, isoyear(d) AS week_year, weekofyear(d) AS week, billable_impressions
    FROM ver_dated WHERE d IS NOT NULL AND placement IS NOT NULL
),
ad_w AS (SELECT advertiser, code, week_year, week, sum(impressions) AS impressions FROM ad GROUP BY ALL),
ver_w AS (SELECT advertiser, code, week_year, week, sum(billable_impressions) AS billable FROM ver GROUP BY ALL),
delivery AS (
    SELECT coalesce(a.advertiser, v.advertiser) AS advertiser, coalesce(a.code, v.code) AS code,
           coalesce(a.week_year, v.week_year) AS week_year, coalesce(a.week, v.week) AS week,
           coalesce(v.billable, 0) AS billable
    FROM ad_w a FULL OUTER JOIN ver_w v
      ON a.advertiser = v.advertiser AND a.code = v.code AND a.week_year = v.week_year AND a.week = v.week
),
weeks AS (SELECT DISTINCT advertiser, week_year, week FROM delivery),
priced AS (
    SELECT p.advertiser, p.supplier, w.week_year, w.week, dl.code IS NOT NULL AS matched,
        CAST(CASE
            WHEN p.cost_method = 'CPMV' THEN CASE WHEN dl.code IS NOT NULL THEN dl.billable / 1000 * coalesce(p.rate, 0) END
            WHEN p.cost_method = 'Free' THEN 0.0
        END AS DOUBLE) AS price
    FROM media_plan p
    JOIN weeks w ON p.advertiser = w.advertiser
    LEFT JOIN delivery dl
      ON dl.advertiser = p.advertiser AND dl.code = p.placement_number
     AND dl.week_year = w.week_year AND dl.week = w.week
),
weekly AS (
    SELECT advertiser, supplier, CAST(week_year AS INTEGER) AS week_year, CAST(week AS INTEGER) AS week,
           CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) AS spend,
           CAST(CASE WHEN bool_or(matched) THEN week END AS INTEGER) AS matched_week
    FROM priced
    GROUP BY advertiser, supplier, week_year, week
)
SELECT * FROM weekly
