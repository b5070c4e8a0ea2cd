-- Plan codes carried by two or more plan lines of an advertiser.
SELECT advertiser, substr(name, 1, 6) AS p_code, count(*) AS n_lines, count(DISTINCT cost_method) AS n_methods,
       coalesce(list_sort(list_distinct(list(supplier) FILTER (WHERE supplier IS NOT NULL))), []) AS suppliers
FROM media_plan WHERE name IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
