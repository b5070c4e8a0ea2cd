-- Ad-server delivery per package code and ISO week.
SELECT advertiser, substr(package, 1, 6) AS package_code, CAST(isoyear(date) AS INTEGER) AS iso_year,
       CAST(weekofyear(date) AS INTEGER) AS iso_week, sum(impressions) AS impressions, sum(clicks) AS clicks,
       count(DISTINCT placement) AS placements
FROM adserver_daily WHERE date IS NOT NULL AND package IS NOT NULL GROUP BY ALL
