-- Cross-engine paid-search totals and cost per click per tactic and ordinal week, with week bounds.
-- engines are summed separately before stacking
WITH ra AS (SELECT 'a' AS engine, advertiser, day, campaign, impressions, clicks, cost FROM search_a_daily
       UNION ALL SELECT 'b', advertiser, day, campaign, impr, clicks, spend FROM search_b_daily),
c AS (
    SELECT engine, advertiser, year(day) AS week_year, (dayofyear(day) - 1) // 7 + 1 AS week, campaign,
           CASE WHEN count(impressions) = count(*) THEN sum(impressions) END AS impressions,
           CASE WHEN count(clicks) = count(*) THEN sum(clicks) END AS clicks,
           CASE WHEN count(cost) = count(*) THEN sum(cost) END AS cost
    FROM ra GROUP BY ALL
),
t AS (
    SELECT c.advertiser, CAST(c.week_year AS INTEGER) AS week_year, CAST(c.week AS INTEGER) AS week, l.tactic,
           CASE WHEN count(c.impressions) = count(*) THEN sum(c.impressions) END AS impressions,
           CASE WHEN count(c.clicks) = count(*) THEN sum(c.clicks) END AS clicks,
           CASE WHEN count(c.cost) = count(*) THEN sum(c.cost) END AS cost
    FROM c LEFT JOIN campaign_tactics l ON c.advertiser = l.advertiser AND c.campaign = l.campaign
    GROUP BY ALL
)
SELECT *, CASE WHEN clicks <> 0 THEN cost / clicks END AS cpc,
       make_date(week_year, 1, 1) + 7 * (week - 1) AS start_date,
       least(make_date(week_year, 1, 1) + 7 * (week - 1) + 6, make_date(week_year, 12, 31)) AS end_date
FROM t
