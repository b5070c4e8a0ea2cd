-- Weekly spend under each saved version of a plan workbook, beside the version before it.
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
weeks AS (SELECT DISTINCT advertiser, week_year, week FROM delivery),
plan_dated AS (
    SELECT *, substr(name, 1, 6) AS code,
        CASE WHEN regexp_full_match(flight_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_start, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_start, '[0-9]{8}') THEN try_strptime(flight_start, '%Y%m%d')::DATE END AS fs,
        CASE WHEN regexp_full_match(flight_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_end, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_end, '[0-9]{8}') THEN try_strptime(flight_end, '%Y%m%d')::DATE END AS fe,
        CASE WHEN regexp_full_match(month_planned_cost, '[0-9]+(\.[0-9]+)?') THEN CAST(month_planned_cost AS DOUBLE) / 4 END AS own_weekly
    FROM plan_versions
),
plan_filled AS (
    SELECT *, abs(((dayofyear(fe) - 1) // 7 + 1) - ((dayofyear(fs) - 1) // 7 + 1)) AS d,
           last_value(own_weekly IGNORE NULLS) OVER (
               PARTITION BY advertiser, source_file, version, sheet ORDER BY plan_row, line_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS weekly
    FROM plan_dated
),
plan AS (
    SELECT * FROM plan_filled
),
priced AS (
    SELECT p.advertiser, p.source_file, p.version, w.week_year, w.week,
        CAST(CASE
            WHEN p.cost_method = 'CPMV' THEN coalesce(dl.billable, 0) / 1000 * p.rate
            WHEN p.cost_method = 'CPM' THEN coalesce(dl.impressions, 0) / 1000 * p.rate
            WHEN p.cost_method = 'CPCV' THEN dl.completions * p.rate
            WHEN p.cost_method = 'Flat' THEN CASE
                WHEN coalesce(dl.billable, 0) > 0 THEN CASE WHEN p.d = 0 THEN p.total_planned_cost WHEN p.d <> 0 THEN p.total_planned_cost / p.d END
                WHEN coalesce(dl.billable, 0) <= 0 THEN 0.0 END
            WHEN p.cost_method = 'CPA' THEN p.weekly
            WHEN p.cost_method = 'Free' THEN 0.0
        END AS DOUBLE) AS price
    FROM plan p
    JOIN weeks w ON p.advertiser = w.advertiser
    LEFT JOIN delivery dl
      ON dl.advertiser = p.advertiser AND dl.code IS NOT DISTINCT FROM p.code
     AND dl.week_year = w.week_year AND dl.week = w.week
),
totals AS (
    SELECT advertiser, source_file, version, week_year, week,
           coalesce(CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE), 0) AS spend, count(*) - count(price) AS unpriced_lines
    FROM priced GROUP BY ALL
),
versions AS (
    SELECT source_file, version, lag(version) OVER (PARTITION BY source_file ORDER BY version) AS prev_version
    FROM (SELECT DISTINCT source_file, version FROM plan_versions)
),
holders AS (
    SELECT DISTINCT p.advertiser, v.* FROM versions v JOIN plan_versions p
      ON p.source_file = v.source_file AND (p.version = v.version OR p.version = v.prev_version)
)
SELECT h.advertiser, h.source_file, h.version, CAST(w.week_year AS INTEGER) AS week_year, CAST(w.week AS INTEGER) AS week,
       h.prev_version, coalesce(t.spend, 0) AS spend,
       CASE WHEN h.prev_version IS NOT NULL THEN coalesce(o.spend, 0) END AS prev_spend,
       coalesce(t.unpriced_lines, 0) AS unpriced_lines
FROM holders h JOIN weeks w USING (advertiser)
LEFT JOIN totals t ON t.advertiser = h.advertiser AND t.source_file = h.source_file AND t.version = h.version
     AND t.week_year = w.week_year AND t.week = w.week
LEFT JOIN totals o ON o.advertiser = h.advertiser AND o.source_file = h.source_file AND o.version = h.prev_version
     AND o.week_year = w.week_year AND o.week = w.week
