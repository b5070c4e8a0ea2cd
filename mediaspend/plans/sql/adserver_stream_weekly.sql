-- Final state of the streaming weekly ad-server totals: per code and ordinal week of dated rows.
SELECT advertiser, substr(placement, 1, 6) AS p_code, CAST(year(date) AS INTEGER) AS week_year,
       CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER) AS week, sum(impressions) AS impressions, sum(clicks) AS clicks,
       sum(video_completions) AS video_completions, count(*) AS rows
FROM adserver_daily WHERE date IS NOT NULL GROUP BY ALL
