-- Delivered placements that meet a planned code only in other case, without outer blanks, or in full.
WITH planned AS (SELECT DISTINCT advertiser, substr(name, 1, 6) AS plan_code FROM media_plan WHERE name IS NOT NULL),
delivered AS (
    SELECT advertiser, placement, coalesce(sum(i), 0) AS impressions, coalesce(sum(b), 0) AS billable_impressions
    FROM (SELECT advertiser, placement, impressions AS i, NULL AS b FROM adserver_daily
          UNION ALL SELECT advertiser, placement, NULL, billable_impressions FROM verification_daily)
    WHERE placement IS NOT NULL GROUP BY ALL
),
stray AS (
    SELECT *, substr(placement, 1, 6) AS p_code, trim(placement, ' ') AS t FROM delivered d
    WHERE NOT EXISTS (SELECT 1 FROM planned p WHERE p.advertiser = d.advertiser AND p.plan_code = substr(d.placement, 1, 6))
),
fits AS (
    SELECT s.*, p.plan_code AS fit FROM stray s JOIN planned p ON p.advertiser = s.advertiser
     AND translate(CASE WHEN length(t) BETWEEN 1 AND 5 THEN substr(p.plan_code, 1, length(t)) ELSE p.plan_code END,
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       = translate(substr(t, 1, 6), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
SELECT advertiser, placement, p_code, CASE WHEN count(*) = 1 THEN min(fit) END AS plan_code,
       list(fit ORDER BY fit) AS candidates, CAST(impressions AS BIGINT) AS impressions,
       CAST(billable_impressions AS BIGINT) AS billable_impressions
FROM fits GROUP BY advertiser, placement, p_code, impressions, billable_impressions
