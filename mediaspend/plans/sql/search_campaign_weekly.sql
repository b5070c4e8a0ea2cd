-- Each search engine summed per advertiser, ordinal week and campaign (strict sums), stacked.
WITH r AS (
    SELECT 'a' AS engine, advertiser, day, campaign, impressions, clicks, cost FROM search_a_daily
    UNION ALL
    SELECT 'b', advertiser, day, campaign, impr, clicks, spend FROM search_b_daily
)
SELECT engine, advertiser, CAST(year(day) AS INTEGER) AS week_year, CAST((dayofyear(day) - 1) // 7 + 1 AS INTEGER) AS week, campaign,
       CASE WHEN count(impressions) = count(*) THEN sum(impressions) END AS impressions,
       CASE WHEN count(clicks) = count(*) THEN sum(clicks) END AS clicks,
       CASE WHEN count(cost) = count(*) THEN sum(cost) END AS cost
FROM r GROUP BY ALL
