-- Per placement and day, the distinct rows of the latest landed file (ties to the larger file id).
WITH r AS (
    SELECT *, max({'l': landed_at, 'f': file_id}) OVER (PARTITION BY advertiser, placement, date) AS latest
    FROM adserver_daily WHERE placement IS NOT NULL AND date IS NOT NULL
)
SELECT DISTINCT advertiser, report_id, file_id, landed_at, site, package, placement, date, impressions, clicks, video_completions
FROM r WHERE landed_at = latest.l AND file_id = latest.f
