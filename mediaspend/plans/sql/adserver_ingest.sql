-- Usable ad-server rows with codes and both week systems.
SELECT *, substr(placement, 1, 6) AS p_code, substr(package, 1, 6) AS package_code,
       CAST(year(date) AS INTEGER) AS week_year, CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER) AS week,
       CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS iso_week
FROM adserver_daily
WHERE date IS NOT NULL AND placement IS NOT NULL AND impressions IS NOT NULL
