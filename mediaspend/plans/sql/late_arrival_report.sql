-- Landing lag of delivery rows per feed, advertiser and ordinal week.
WITH vd AS (SELECT *, CASE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(date), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN try_strptime(substr(trim(date), 1, 6) || '20' || substr(trim(date), 7, 2), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(date), '%m-%d-%Y')::DATE
    END AS d FROM verification_daily),
l AS (
    SELECT 'adserver' AS feed, advertiser, date AS d, CAST(landed_at AS DATE) - date AS lag_days FROM adserver_daily WHERE date IS NOT NULL
    UNION ALL
    SELECT 'verification', advertiser, d, CAST(landed_at AS DATE) - d FROM vd WHERE d IS NOT NULL
)
SELECT feed, advertiser, CAST(year(d) AS INTEGER) AS week_year, CAST((dayofyear(d) - 1) // 7 + 1 AS INTEGER) AS week,
       count(*) AS rows, sum(CASE WHEN lag_days > 14 THEN 1 ELSE 0 END) AS late_rows, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY ALL
