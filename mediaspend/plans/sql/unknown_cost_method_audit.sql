-- Plan lines whose cost method is not one of the six known methods, exactly as spelled.
SELECT source_file, sheet, plan_row, advertiser, supplier, cost_method,
       CASE lower(trim(cost_method)) WHEN 'cpmv' THEN 'CPMV' WHEN 'cpm' THEN 'CPM' WHEN 'cpcv' THEN 'CPCV'
            WHEN 'flat' THEN 'Flat' WHEN 'cpa' THEN 'CPA' WHEN 'free' THEN 'Free' END AS near_method
FROM media_plan
WHERE cost_method IS NULL OR cost_method NOT IN ('CPMV', 'CPM', 'CPCV', 'Flat', 'CPA', 'Free')
