-- Runs of two or more flight days without delivery, after a placement code's first delivery.
WITH plan AS (
    SELECT advertiser, substr(name, 1, 6) AS p_code,
        CASE WHEN regexp_full_match(flight_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_start, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_start, '[0-9]{8}') THEN try_strptime(flight_start, '%Y%m%d')::DATE END AS fs,
        CASE WHEN regexp_full_match(flight_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_end, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_end, '[0-9]{8}') THEN try_strptime(flight_end, '%Y%m%d')::DATE END AS fe
    FROM media_plan
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day FROM adserver_daily
),
latest AS (SELECT advertiser, max(date) AS last_day FROM adserver_daily GROUP BY ALL),
delivered AS (
    SELECT DISTINCT advertiser, substr(placement, 1, 6) AS p_code, date AS day FROM adserver_daily WHERE impressions > 0 AND date IS NOT NULL
),
span AS (SELECT advertiser, p_code, min(day) AS first, max(day) AS last FROM delivered GROUP BY ALL),
silent AS (
    SELECT DISTINCT p.advertiser, p.p_code, c.day, s.last
    FROM plan p JOIN span s USING (advertiser, p_code) JOIN latest l USING (advertiser)
    JOIN calendar c ON c.day BETWEEN least(p.fs, p.fe) AND greatest(p.fs, p.fe) AND c.day > s.first AND c.day <= l.last_day
    WHERE p.fs IS NOT NULL AND p.fe IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM delivered d WHERE d.advertiser = p.advertiser AND d.p_code = p.p_code AND d.day = c.day)
),
runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY advertiser, p_code ORDER BY day) AS INTEGER) AS run FROM silent
)
SELECT advertiser, p_code, min(day) AS silent_from, max(day) AS silent_to, CAST(count(*) AS INTEGER) AS days, max(last) > max(day) AS resumed
FROM runs GROUP BY advertiser, p_code, run HAVING count(*) >= 2
