-- Typed plan lines with code, parsed flights, flight week difference and days, and carried-down weekly cost.
WITH p AS (
    SELECT *, CASE WHEN regexp_full_match(flight_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_start, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_start, '[0-9]{8}') THEN try_strptime(flight_start, '%Y%m%d')::DATE END AS fs,
        CASE WHEN regexp_full_match(flight_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(flight_end, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(flight_end, '[0-9]{8}') THEN try_strptime(flight_end, '%Y%m%d')::DATE END AS fe,
        CASE WHEN regexp_full_match(month_planned_cost, '[0-9]+(\.[0-9]+)?') THEN CAST(month_planned_cost AS DOUBLE) / 4 END AS own_weekly
    FROM media_plan
)
SELECT advertiser, source_file, sheet, plan_row, name, substr(name, 1, 6) AS p_code, placement_number, supplier,
       cost_method, rate, total_planned_cost, fs AS flight_start, fe AS flight_end,
       CAST(abs(((dayofyear(fe) - 1) // 7 + 1) - ((dayofyear(fs) - 1) // 7 + 1)) AS INTEGER) AS flight_week_diff,
       CAST(abs(fe - fs) AS INTEGER) AS flight_days,
       last_value(own_weekly IGNORE NULLS) OVER (PARTITION BY advertiser, source_file, sheet ORDER BY plan_row
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS weekly_planned_cost
FROM p
