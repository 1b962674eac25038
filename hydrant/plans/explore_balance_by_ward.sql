-- Balance explore by ward; flag measures over the flags of each ward-day, litres once per ward-day.
WITH d AS (SELECT * FROM {{balance_with_waste}} AS bw),
per_ward AS (
  SELECT village_ward,
         SUM(CAST(round(total_pumped * 100) AS BIGINT)) / 100.0 AS total_pumped,
         SUM(CAST(round(total_consumed * 100) AS BIGINT)) / 100.0 AS total_consumed,
         SUM(CAST(round(non_revenue_water * 100) AS BIGINT)) / 100.0 AS total_non_revenue_water,
         SUM(CAST(round(leakage_pct * 100) AS BIGINT)) / (COUNT(leakage_pct) * 100.0) AS avg_leakage_pct,
         SUM(CAST(round(waste_index_score * 100) AS BIGINT)) / (COUNT(waste_index_score) * 100.0) AS waste_index_score
  FROM d GROUP BY village_ward
),
fl AS (
  SELECT d.village_ward, COUNT(f.anomaly_type) AS total_anomalies,
         AVG(f.severity) AS avg_severity, AVG(f.ml_confidence) AS avg_ml_confidence
  FROM d JOIN anomaly_flags f ON d.date = f.date AND d.village_ward = f.village_ward
  GROUP BY d.village_ward
)
SELECT w.village_ward, w.total_pumped, w.total_consumed, w.total_non_revenue_water, w.avg_leakage_pct,
       w.waste_index_score, CAST(COALESCE(fl.total_anomalies, 0) AS BIGINT) AS total_anomalies,
       fl.avg_severity, fl.avg_ml_confidence
FROM per_ward w LEFT JOIN fl ON w.village_ward IS NOT DISTINCT FROM fl.village_ward
