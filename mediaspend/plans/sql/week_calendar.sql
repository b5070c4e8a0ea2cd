-- Every date of the delivery span with its ordinal and ISO weeks and their bounds.
WITH vd AS (SELECT CASE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(date), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN try_strptime(substr(trim(date), 1, 6) || '20' || substr(trim(date), 7, 2), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(date), '%m-%d-%Y')::DATE
    END AS d FROM verification_daily),
dates AS (SELECT date AS d FROM adserver_daily UNION ALL SELECT d FROM vd),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM dates),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span WHERE lo IS NOT NULL),
w AS (SELECT date, CAST(year(date) AS INTEGER) AS week_year, CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER) AS week FROM days)
SELECT date, week_year, week,
       make_date(week_year, 1, 1) + 7 * (week - 1) AS week_start,
       least(make_date(week_year, 1, 1) + 7 * (week - 1) + 6, make_date(week_year, 12, 31)) AS week_end,
       CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       date - CAST(isodow(date) - 1 AS INTEGER) AS iso_start, date - CAST(isodow(date) - 1 AS INTEGER) + 6 AS iso_end
FROM w
