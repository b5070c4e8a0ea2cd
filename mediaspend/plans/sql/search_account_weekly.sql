-- Weekly totals and cost per click of the account 'Quince Trading Group Brand' of the first engine.
WITH t AS (
    SELECT advertiser, CAST(year(day) AS INTEGER) AS week_year, CAST((dayofyear(day) - 1) // 7 + 1 AS INTEGER) AS week, account,
           CASE WHEN count(impressions) = count(*) THEN sum(impressions) END AS impressions,
           CASE WHEN count(clicks) = count(*) THEN sum(clicks) END AS clicks,
           CASE WHEN count(cost) = count(*) THEN sum(cost) END AS cost
    FROM search_a_daily WHERE account = 'Quince Trading Group Brand' GROUP BY ALL
)
SELECT *, CASE WHEN clicks <> 0 THEN cost / clicks END AS cpc FROM t
