-- Plan lines with problems in their flight or cost fields, naming each problem (sorted).
WITH p AS (
    SELECT *, CASE WHEN regexp_full_match(flight_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_start, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_start, '[0-9]{8}') THEN try_strptime(flight_start, '%Y%m%d')::DATE END AS fs,
        CASE WHEN regexp_full_match(flight_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_end, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_end, '[0-9]{8}') THEN try_strptime(flight_end, '%Y%m%d')::DATE END AS fe
    FROM media_plan
),
c AS (
    SELECT source_file, sheet, plan_row, advertiser, list_sort(list_filter([
        CASE WHEN fs IS NULL THEN 'bad_flight_start' END,
        CASE WHEN fe IS NULL THEN 'bad_flight_end' END,
        CASE WHEN fs > fe THEN 'start_after_end' END,
        CASE WHEN name IS NULL THEN 'null_name' END,
        CASE WHEN supplier IS NULL THEN 'null_supplier' END,
        CASE WHEN rate IS NULL THEN 'null_rate' END,
        CASE WHEN total_planned_cost IS NULL THEN 'null_total' END,
        CASE WHEN month_planned_cost IS NOT NULL AND NOT regexp_full_match(month_planned_cost, '[0-9]+(\.[0-9]+)?') THEN 'bad_month_cost' END
    ], lambda x: x IS NOT NULL)) AS problems
    FROM p
)
SELECT * FROM c WHERE len(problems) > 0
