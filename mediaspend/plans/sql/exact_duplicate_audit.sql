-- Rows per delivery table and landed file, and how many are extra copies of an equal row.
WITH u AS (
    SELECT 'adserver_daily' AS table_name, file_id, n FROM (
        SELECT file_id, count(*) AS n FROM adserver_daily
        GROUP BY advertiser, report_id, file_id, landed_at, site, package, placement, date, impressions, clicks, video_completions)
    UNION ALL
    SELECT 'verification_daily', file_id, n FROM (
        SELECT file_id, count(*) AS n FROM verification_daily
        GROUP BY advertiser, file_id, landed_at, campaign, media_property, placement, date, billable_impressions)
    UNION ALL
    SELECT 'search_a_daily', CAST(NULL AS BIGINT), n FROM (
        SELECT count(*) AS n FROM search_a_daily GROUP BY advertiser, day, account, campaign, impressions, clicks, cost)
    UNION ALL
    SELECT 'search_b_daily', CAST(NULL AS BIGINT), n FROM (
        SELECT count(*) AS n FROM search_b_daily GROUP BY advertiser, day, campaign, impr, clicks, spend)
)
SELECT table_name, file_id, sum(n) AS rows, sum(n - 1) AS extra_copies
FROM u GROUP BY table_name, file_id HAVING sum(n - 1) > 0
