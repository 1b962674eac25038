-- Balance explore by waste band; flags counted per matching ward-day.
WITH d AS (
  SELECT b.*, w.waste_category
  FROM {{water_balance}} AS b
  JOIN {{waste_index}} AS w ON b.date IS NOT DISTINCT FROM w.date AND b.village_ward IS NOT DISTINCT FROM w.village_ward
),
per_cat AS (
  SELECT waste_category, CAST(COUNT(*) AS BIGINT) AS ward_days,
         SUM(CAST(round(total_pumped * 100) AS BIGINT)) / 100.0 AS total_pumped,
         SUM(CAST(round(non_revenue_water * 100) AS BIGINT)) / 100.0 AS total_non_revenue_water,
         SUM(CAST(round(leakage_pct * 100) AS BIGINT)) / (COUNT(leakage_pct) * 100.0) AS avg_leakage_pct
  FROM d GROUP BY waste_category
),
fl AS (
  SELECT d.waste_category, COUNT(*) AS n
  FROM d JOIN anomaly_flags f ON d.date = f.date AND d.village_ward = f.village_ward
  GROUP BY d.waste_category
)
SELECT c.waste_category, c.ward_days, c.total_pumped, c.total_non_revenue_water, c.avg_leakage_pct,
       CAST(COALESCE(fl.n, 0) AS BIGINT) AS total_anomalies
FROM per_cat c LEFT JOIN fl ON c.waste_category IS NOT DISTINCT FROM fl.waste_category
