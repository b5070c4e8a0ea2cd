-- Impressions per report file and placement code against the landed ad-server table over the file's date range.
WITH f AS (
    SELECT export_id, advertiser, file_name, string_split(replace(content, chr(13), ''), chr(10)) AS lines
    FROM report_exports
),
m AS (SELECT *, list_position(lines, 'Report Fields') AS marker FROM f),
l AS (
    SELECT export_id, advertiser, file_name, marker, unnest(lines) AS line, generate_subscripts(lines, 1) AS i FROM m
),
ft AS (
    SELECT export_id, min(i) AS footer_at FROM l
    WHERE marker IS NOT NULL AND i > marker + 1 AND starts_with(line, 'Grand Total:') GROUP BY 1
),
hdr AS (SELECT export_id, list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1),
            lambda v: CASE WHEN v = '' THEN NULL
                           WHEN starts_with(v, '"') THEN replace(substr(v, 2, length(v) - 2), '""', '"')
                           ELSE v END) AS header FROM l WHERE i = marker + 1),
rng AS (
    SELECT export_id,
        try_strptime(substr(regexp_extract(line, '^Date Range,([0-9]{2}/[0-9]{2}/[0-9]{2}) - ([0-9]{2}/[0-9]{2}/[0-9]{2})', 1), 1, 6)
                     || '20' || substr(regexp_extract(line, '^Date Range,([0-9]{2}/[0-9]{2}/[0-9]{2}) - ([0-9]{2}/[0-9]{2}/[0-9]{2})', 1), 7, 2), '%m/%d/%Y')::DATE AS range_start,
        try_strptime(substr(regexp_extract(line, '^Date Range,([0-9]{2}/[0-9]{2}/[0-9]{2}) - ([0-9]{2}/[0-9]{2}/[0-9]{2})', 2), 1, 6)
                     || '20' || substr(regexp_extract(line, '^Date Range,([0-9]{2}/[0-9]{2}/[0-9]{2}) - ([0-9]{2}/[0-9]{2}/[0-9]{2})', 2), 7, 2), '%m/%d/%Y')::DATE AS range_end,
        row_number() OVER (PARTITION BY export_id ORDER BY i) AS k
    FROM l WHERE starts_with(line, 'Date Range,')
),
data AS (
    SELECT l.export_id, l.advertiser, l.line, row_number() OVER (PARTITION BY l.export_id ORDER BY l.i) AS line_no
    FROM l LEFT JOIN ft ON l.export_id = ft.export_id
    WHERE l.marker IS NOT NULL AND l.i > l.marker + 1 AND (ft.footer_at IS NULL OR l.i < ft.footer_at) AND l.line <> ''
),
parsed AS (
    SELECT d.export_id, d.advertiser, CAST(d.line_no AS INTEGER) AS line_no, h.header, list_transform(regexp_extract_all(d.line, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1),
            lambda v: CASE WHEN v = '' THEN NULL
                           WHEN starts_with(v, '"') THEN replace(substr(v, 2, length(v) - 2), '""', '"')
                           ELSE v END) AS fields
    FROM data d JOIN hdr h ON d.export_id = h.export_id
),
rows AS (
    SELECT p.export_id, p.advertiser, p.line_no,
           p.fields[list_position(p.header, 'Site (DCM)')] AS site,
           p.fields[list_position(p.header, 'Package/Roadblock')] AS package,
           p.fields[list_position(p.header, 'Placement')] AS placement,
           try_strptime(p.fields[list_position(p.header, 'Date')], '%Y-%m-%d')::DATE AS date,
           TRY_CAST(p.fields[list_position(p.header, 'Impressions')] AS BIGINT) AS impressions,
           TRY_CAST(p.fields[list_position(p.header, 'Clicks')] AS BIGINT) AS clicks,
           r.range_start, r.range_end
    FROM parsed p LEFT JOIN (SELECT * FROM rng WHERE k = 1) r ON p.export_id = r.export_id
),
per_code AS (
    SELECT export_id, advertiser, substr(placement, 1, 6) AS p_code, range_start, range_end, sum(impressions) AS report_impressions
    FROM rows GROUP BY ALL
)
SELECT pc.export_id, pc.advertiser, pc.p_code, pc.report_impressions,
       CAST(coalesce((SELECT sum(a.impressions) FROM adserver_daily a
                      WHERE a.advertiser = pc.advertiser AND substr(a.placement, 1, 6) = pc.p_code
                        AND a.date BETWEEN pc.range_start AND pc.range_end), 0) AS BIGINT) AS table_impressions,
       pc.report_impressions - CAST(coalesce((SELECT sum(a.impressions) FROM adserver_daily a
                      WHERE a.advertiser = pc.advertiser AND substr(a.placement, 1, 6) = pc.p_code
                        AND a.date BETWEEN pc.range_start AND pc.range_end), 0) AS BIGINT) AS diff
FROM per_code pc
