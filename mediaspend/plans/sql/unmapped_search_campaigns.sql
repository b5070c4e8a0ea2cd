-- Search campaigns without an exact-text tactic lookup row, with their rows and cost.
WITH r AS (
    SELECT 'a' AS engine, advertiser, campaign, cost FROM search_a_daily
    UNION ALL
    SELECT 'b', advertiser, campaign, spend FROM search_b_daily
)
SELECT engine, advertiser, campaign, count(*) AS rows, sum(cost) AS cost
FROM r
WHERE NOT EXISTS (SELECT 1 FROM campaign_tactics l WHERE l.advertiser = r.advertiser AND l.campaign = r.campaign)
GROUP BY ALL
