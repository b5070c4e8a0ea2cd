-- Plan lines whose method, rate or total differs from the nearest earlier version holding the line.
WITH pairs AS (
    SELECT n.*, o.version AS prev_version, o.cost_method AS old_cost_method, o.rate AS old_rate,
           o.total_planned_cost AS old_total_planned_cost
    FROM plan_versions n JOIN plan_versions o
      ON o.source_file = n.source_file AND o.line_id = n.line_id
     AND o.version = (SELECT max(p.version) FROM plan_versions p
                      WHERE p.source_file = n.source_file AND p.line_id = n.line_id AND p.version < n.version)
)
SELECT source_file, version, line_id, prev_version, advertiser, saved_at, name, supplier,
       old_cost_method, cost_method AS new_cost_method, old_rate, rate AS new_rate,
       old_total_planned_cost, total_planned_cost AS new_total_planned_cost,
       list_filter([CASE WHEN old_cost_method IS DISTINCT FROM cost_method THEN 'cost_method' END,
                    CASE WHEN old_rate IS DISTINCT FROM rate THEN 'rate' END,
                    CASE WHEN old_total_planned_cost IS DISTINCT FROM total_planned_cost THEN 'total_planned_cost' END],
                   lambda c: c IS NOT NULL) AS changed
FROM pairs WHERE len(changed) > 0
