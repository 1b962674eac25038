-- Ward-days whose balance differs between the stored readings and those after both merges.
WITH merged_pumps AS ({{upsert_pump_feed}}),
merged_meters AS ({{upsert_meter_feed}}),
o AS (SELECT b.*, w.waste_category AS category FROM {{water_balance}} AS b JOIN {{waste_index}} AS w
      ON b.date IS NOT DISTINCT FROM w.date AND b.village_ward IS NOT DISTINCT FROM w.village_ward),
n AS (
  SELECT * FROM (
    WITH pump_inflow AS (SELECT * FROM merged_pumps), household_consumption AS (SELECT * FROM merged_meters)
    SELECT b.*, w.waste_category AS category FROM {{water_balance}} AS b JOIN {{waste_index}} AS w
      ON b.date IS NOT DISTINCT FROM w.date AND b.village_ward IS NOT DISTINCT FROM w.village_ward
  ) AS x
)
SELECT CASE WHEN n.category IS NULL THEN o.date ELSE n.date END AS date,
       CASE WHEN n.category IS NULL THEN o.village_ward ELSE n.village_ward END AS village_ward,
       CASE WHEN o.category IS NULL THEN 'added' WHEN n.category IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.total_pumped AS old_pumped, n.total_pumped AS new_pumped,
       o.total_consumed AS old_consumed, n.total_consumed AS new_consumed,
       o.leakage_pct AS old_leakage_pct, n.leakage_pct AS new_leakage_pct,
       o.category AS old_category, n.category AS new_category
FROM o FULL OUTER JOIN n ON o.date IS NOT DISTINCT FROM n.date AND o.village_ward IS NOT DISTINCT FROM n.village_ward
WHERE o.category IS NULL OR n.category IS NULL OR o.total_pumped IS DISTINCT FROM n.total_pumped
   OR o.total_consumed IS DISTINCT FROM n.total_consumed
