-- Balance explore by alert status and anomaly type; a ward-day counts once per group.
WITH d AS (
  SELECT *, CASE WHEN leakage_pct > 20 THEN 'ABOVE THRESHOLD' ELSE 'WITHIN LIMIT' END AS leakage_alert_status
  FROM {{balance_with_waste}} AS bw
),
f AS (
  SELECT date, village_ward, anomaly_type, COUNT(*) AS n,
         SUM(severity) FILTER (WHERE NOT isnan(severity)) AS s, COUNT(severity) FILTER (WHERE NOT isnan(severity)) AS sn,
         SUM(ml_confidence) FILTER (WHERE NOT isnan(ml_confidence)) AS c,
         COUNT(ml_confidence) FILTER (WHERE NOT isnan(ml_confidence)) AS cn
  FROM anomaly_flags GROUP BY ALL
)
SELECT leakage_alert_status, anomaly_type,
       SUM(CAST(round(total_pumped * 100) AS BIGINT)) / 100.0 AS total_pumped,
       SUM(CAST(round(total_consumed * 100) AS BIGINT)) / 100.0 AS total_consumed,
       SUM(CAST(round(non_revenue_water * 100) AS BIGINT)) / 100.0 AS total_non_revenue_water,
       AVG(leakage_pct) AS avg_leakage_pct, AVG(CASE WHEN waste_category IS NOT NULL THEN leakage_pct END) AS waste_avg_leakage_pct,
       AVG(waste_index_score) AS waste_index_score,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total_anomalies, SUM(s) / SUM(sn) AS avg_severity,
       SUM(c) / SUM(cn) AS avg_ml_confidence
FROM d LEFT JOIN f ON d.date = f.date AND d.village_ward = f.village_ward
GROUP BY leakage_alert_status, anomaly_type
