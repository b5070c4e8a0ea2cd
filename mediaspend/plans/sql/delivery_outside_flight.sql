-- Ad-server delivery dated outside every valid flight of the plan lines carrying its code.
WITH ad AS (SELECT advertiser, substr(placement, 1, 6) AS p_code, date, impressions FROM adserver_daily
            WHERE date IS NOT NULL AND placement IS NOT NULL),
pl AS (
    SELECT advertiser, substr(name, 1, 6) AS p_code, fs, fe FROM (
        SELECT *, CASE WHEN regexp_full_match(flight_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_start, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_start, '[0-9]{8}') THEN try_strptime(flight_start, '%Y%m%d')::DATE END AS fs,
        CASE WHEN regexp_full_match(flight_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_end, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_end, '[0-9]{8}') THEN try_strptime(flight_end, '%Y%m%d')::DATE END AS fe FROM media_plan)
    WHERE name IS NOT NULL
),
codes AS (SELECT DISTINCT advertiser, p_code FROM pl),
outside AS (
    SELECT a.* FROM ad a JOIN codes c ON a.advertiser = c.advertiser AND a.p_code = c.p_code
    WHERE NOT EXISTS (
        SELECT 1 FROM pl WHERE pl.advertiser = a.advertiser AND pl.p_code = a.p_code
          AND pl.fs IS NOT NULL AND pl.fe IS NOT NULL AND pl.fs <= pl.fe AND a.date BETWEEN pl.fs AND pl.fe)
)
SELECT advertiser, p_code, count(*) AS rows_outside, sum(impressions) AS impressions_outside,
       min(date) AS first_outside, max(date) AS last_outside
FROM outside GROUP BY ALL
