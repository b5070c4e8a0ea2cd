-- Weekly supplier spend with each delivery day counted for one plan line, beside the spend in which all lines of a code count it.
WITH ad AS (
    SELECT advertiser, substr(placement, 1, 6) AS code,
           year(date) AS week_year, (dayofyear(date) - 1) // 7 + 1 AS week,
           impressions, video_completions, date AS d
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
           year(d) AS week_year, (dayofyear(d) - 1) // 7 + 1 AS week, billable_impressions, d
    FROM ver_dated WHERE d IS NOT NULL
),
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
days AS (
    SELECT advertiser, code, d AS day, week_year, week, impressions, video_completions, NULL AS billable, 1 AS ad, 0 AS ver FROM ad
    UNION ALL SELECT advertiser, code, d, week_year, week, NULL, NULL, billable_impressions, 0, 1 FROM ver
),
weeks AS (SELECT DISTINCT advertiser, week_year, week FROM days),
owners AS (
    SELECT t.advertiser, t.code, t.day, p.source_file, p.sheet, p.plan_row
    FROM (SELECT DISTINCT advertiser, code, day FROM days) t JOIN plan p
      ON p.advertiser = t.advertiser AND p.code IS NOT DISTINCT FROM t.code AND t.day BETWEEN least(p.fs, p.fe) AND greatest(p.fs, p.fe)
      AND p.fs IS NOT NULL AND p.fe IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.advertiser, t.code, t.day
        ORDER BY least(p.fs, p.fe) DESC, greatest(p.fs, p.fe), p.source_file, p.sheet, p.plan_row) = 1
),
given AS (
    SELECT 'single' AS kind, o.source_file, o.sheet, o.plan_row, t.* FROM days t JOIN owners o
      ON o.advertiser = t.advertiser AND o.code IS NOT DISTINCT FROM t.code AND o.day = t.day
    UNION ALL
    SELECT 'repeated', p.source_file, p.sheet, p.plan_row, t.* FROM days t JOIN plan p
      ON p.advertiser = t.advertiser AND p.code IS NOT DISTINCT FROM t.code
),
delivery AS (
    SELECT kind, source_file, sheet, plan_row, week_year, week,
           CASE WHEN count(impressions) = sum(ad) THEN sum(impressions) END AS impressions,
           CASE WHEN count(video_completions) = sum(ad) THEN sum(video_completions) END AS completions,
           CASE WHEN count(billable) = sum(ver) THEN sum(billable) END AS billable
    FROM given GROUP BY ALL
),
priced AS (
    SELECT k.kind, p.advertiser, p.supplier, w.week_year, w.week,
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
    FROM plan p JOIN weeks w ON p.advertiser = w.advertiser CROSS JOIN (VALUES ('single'), ('repeated')) k(kind)
    LEFT JOIN delivery dl ON dl.kind = k.kind AND dl.source_file = p.source_file AND dl.sheet = p.sheet AND dl.plan_row = p.plan_row
     AND dl.week_year = w.week_year AND dl.week = w.week
)
SELECT advertiser, supplier, CAST(week_year AS INTEGER) AS week_year, CAST(week AS INTEGER) AS week,
       coalesce(CAST(sum(CAST(price AS DECIMAL(38, 10))) FILTER (kind = 'single') AS DOUBLE), 0) AS spend,
       coalesce(CAST(sum(CAST(price AS DECIMAL(38, 10))) FILTER (kind = 'repeated') AS DOUBLE), 0) AS repeated_spend
FROM priced GROUP BY ALL
