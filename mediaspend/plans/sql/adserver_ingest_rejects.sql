-- Ad-server rows without a date, placement or impressions, with the names of the missing columns.
SELECT *, list_filter([CASE WHEN date IS NULL THEN 'date' END, CASE WHEN impressions IS NULL THEN 'impressions' END,
                       CASE WHEN placement IS NULL THEN 'placement' END], lambda x: x IS NOT NULL) AS missing
FROM adserver_daily WHERE date IS NULL OR impressions IS NULL OR placement IS NULL
