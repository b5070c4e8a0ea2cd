-- Campaigns listed more than once in the tactic lookup, with their distinct tactics.
SELECT advertiser, campaign, count(*) AS n_rows,
       coalesce(list_sort(list_distinct(list(tactic) FILTER (WHERE tactic IS NOT NULL))), []) AS tactics,
       coalesce(len(list_distinct(list(tactic) FILTER (WHERE tactic IS NOT NULL))), 0) > 1 AS conflicting
FROM campaign_tactics GROUP BY advertiser, campaign HAVING count(*) >= 2
