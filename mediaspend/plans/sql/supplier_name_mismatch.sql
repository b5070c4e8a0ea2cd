-- Plan lines whose supplier differs from a site the ad server reports for the same code.
WITH sites AS (
    SELECT advertiser, substr(placement, 1, 6) AS p_code, list_sort(list_distinct(list(site))) AS sites
    FROM adserver_daily WHERE placement IS NOT NULL GROUP BY ALL
)
SELECT p.source_file, p.sheet, p.plan_row, p.advertiser, s.p_code, p.supplier, s.sites,
       CASE WHEN p.supplier IS NULL THEN false
            ELSE len(list_filter(s.sites, lambda x: lower(trim(x)) = lower(trim(p.supplier)))) > 0 END AS same_ignoring_case
FROM media_plan p JOIN sites s ON p.advertiser = s.advertiser AND substr(p.name, 1, 6) = s.p_code
WHERE p.supplier IS NULL OR len(list_filter(s.sites, lambda x: x <> p.supplier)) > 0
