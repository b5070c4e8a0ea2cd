-- Final state of the streaming daily paid-search totals per engine and advertiser.
WITH r AS (
    SELECT 'a' AS engine, advertiser, day, impressions, clicks, cost FROM search_a_daily
    UNION ALL SELECT 'b', advertiser, day, impr, clicks, spend FROM search_b_daily
),
t AS (SELECT engine, advertiser, day, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost FROM r GROUP BY ALL)
SELECT *, CASE WHEN clicks <> 0 THEN cost / clicks END AS cpc FROM t
