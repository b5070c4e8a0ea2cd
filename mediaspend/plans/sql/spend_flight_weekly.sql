-- Weekly supplier spend with Flat fees spread over the weeks that hold a day of the flight.
WITH ad AS (
    SELECT advertiser, substr(placement, 1, 6) AS code,
           year(date) AS week_year, (dayofyear(date) - 1) // 7 + 1 AS week,
           impressions, clicks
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
           CASE WHEN count(impressions) = count(*) THEN sum(impressions) END AS impressions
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
           a.impressions, v.billable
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
             WHEN regexp_full_match(flight_end, '[0-9]{8}') THEN try_strptime(flight_end, '%Y%m%d')::DATE END AS fe
    FROM media_plan
    WHERE cost_method IS NULL OR cost_method NOT IN ('CPM', 'CPCV', 'CPA')
),
plan AS (
    SELECT *, abs(((dayofyear(fe) - 1) // 7 + 1) - ((dayofyear(fs) - 1) // 7 + 1)) AS d FROM plan_dated
),
priced AS (
    SELECT p.advertiser, p.supplier, w.week_year, w.week,
        CASE
            WHEN p.cost_method = 'CPMV' THEN coalesce(dl.billable, 0) / 1000 * p.rate
            WHEN p.cost_method = 'Flat' THEN CASE
                WHEN coalesce(dl.billable, 0) > 0 THEN CASE WHEN p.d = 0 THEN p.total_planned_cost WHEN p.d <> 0 THEN p.total_planned_cost / p.d END
                WHEN coalesce(dl.billable, 0) <= 0 THEN 0.0 END
            WHEN p.cost_method = 'Free' THEN 0.0
        END AS week_difference_price,
        CASE
            WHEN p.cost_method = 'CPMV' THEN coalesce(dl.billable, 0) / 1000 * p.rate
            WHEN p.cost_method = 'Flat' THEN CASE
                WHEN coalesce(dl.billable, 0) <= 0 THEN 0.0
                WHEN p.fs IS NULL OR p.fe IS NULL THEN NULL
                ELSE (SELECT CASE WHEN count(*) FILTER (year(x) = w.week_year AND (dayofyear(x) - 1) // 7 + 1 = w.week) = 0 THEN 0.0
                             ELSE p.total_planned_cost / count(DISTINCT (year(x), (dayofyear(x) - 1) // 7)) END
                      FROM (SELECT unnest(generate_series(least(p.fs, p.fe), greatest(p.fs, p.fe), INTERVAL 1 DAY)) AS x)) END
            WHEN p.cost_method = 'Free' THEN 0.0
        END AS price
    FROM plan p
    JOIN weeks w ON p.advertiser = w.advertiser
    LEFT JOIN delivery dl
      ON dl.advertiser = p.advertiser AND dl.code IS NOT DISTINCT FROM p.code
     AND dl.week_year = w.week_year AND dl.week = w.week
)
SELECT advertiser, supplier, CAST(week_year AS INTEGER) AS week_year, CAST(week AS INTEGER) AS week,
       CASE WHEN count(price) = count(*) THEN CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) END AS spend,
       CASE WHEN count(week_difference_price) = count(*) THEN CAST(sum(CAST(week_difference_price AS DECIMAL(38, 10))) AS DOUBLE) END AS week_difference_spend
FROM priced
GROUP BY ALL
