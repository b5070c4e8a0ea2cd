-- Served versus verified impressions per site (each code's most frequent site) and ordinal week.
WITH vd AS (SELECT *, CASE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(date), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN try_strptime(substr(trim(date), 1, 6) || '20' || substr(trim(date), 7, 2), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(date), '%m-%d-%Y')::DATE
    END AS d FROM verification_daily),
ad AS (SELECT advertiser, substr(placement, 1, 6) AS p_code, site, year(date) AS week_year, (dayofyear(date) - 1) // 7 + 1 AS week, impressions
       FROM adserver_daily WHERE date IS NOT NULL AND placement IS NOT NULL),
ver AS (SELECT advertiser, substr(placement, 1, 6) AS p_code, year(d) AS week_year, (dayofyear(d) - 1) // 7 + 1 AS week, billable_impressions
        FROM vd WHERE d IS NOT NULL AND placement IS NOT NULL),
site_n AS (SELECT advertiser, p_code, site, count(*) AS n FROM ad GROUP BY ALL),
code_site AS (
    SELECT advertiser, p_code, site FROM (
        SELECT *, row_number() OVER (PARTITION BY advertiser, p_code ORDER BY n DESC, site ASC) AS rn FROM site_n)
    WHERE rn = 1
),
u AS (
    SELECT advertiser, p_code, week_year, week, impressions AS served, CAST(NULL AS BIGINT) AS billable FROM ad
    UNION ALL
    SELECT advertiser, p_code, week_year, week, NULL, billable_impressions FROM ver
),
s AS (
    SELECT u.advertiser, c.site, CAST(u.week_year AS INTEGER) AS week_year, CAST(u.week AS INTEGER) AS week,
           coalesce(sum(u.served), 0) AS served, coalesce(sum(u.billable), 0) AS billable
    FROM u JOIN code_site c ON u.advertiser = c.advertiser AND u.p_code = c.p_code
    GROUP BY ALL
)
SELECT *, CASE WHEN served <> 0 THEN billable / served END AS verified_share FROM s
