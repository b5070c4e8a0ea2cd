-- Verification rows whose date text is not a valid month-day-year date.
SELECT * FROM verification_daily
WHERE CASE
    WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(date), '%m/%d/%Y')::DATE
    WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN try_strptime(substr(trim(date), 1, 6) || '20' || substr(trim(date), 7, 2), '%m/%d/%Y')::DATE
    WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(date), '%m-%d-%Y')::DATE
END IS NULL
