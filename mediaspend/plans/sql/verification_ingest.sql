-- Verification rows with a valid month-day-year date, typed, with codes and both week systems.
WITH v AS (SELECT * EXCLUDE (date), CASE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(date), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN try_strptime(substr(trim(date), 1, 6) || '20' || substr(trim(date), 7, 2), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(date), '%m-%d-%Y')::DATE
    END AS date FROM verification_daily)
SELECT advertiser, file_id, landed_at, campaign, media_property, placement, date, billable_impressions,
       substr(placement, 1, 6) AS p_code,
       CAST(year(date) AS INTEGER) AS week_year, CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER) AS week,
       CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS iso_week
FROM v WHERE date IS NOT NULL
