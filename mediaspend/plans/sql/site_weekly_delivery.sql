-- Served impressions, clicks, advertisers and click-through rate per site and ordinal week.
WITH s AS (
    SELECT site, CAST(year(date) AS INTEGER) AS week_year, CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER) AS week,
           coalesce(sum(impressions), 0) AS impressions, coalesce(sum(clicks), 0) AS clicks,
           count(DISTINCT advertiser) AS advertisers
    FROM adserver_daily WHERE date IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr FROM s
