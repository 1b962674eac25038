-- Per severity tier: count, mean severity and confidence.
SELECT CASE WHEN severity > 0.65 THEN 'HIGH' WHEN severity > 0.55 THEN 'MEDIUM' ELSE 'LOW' END AS severity_tier,
       CAST(COUNT(*) AS BIGINT) AS total_anomalies, AVG(severity) AS avg_severity,
       AVG(ml_confidence) AS avg_ml_confidence
FROM anomaly_flags GROUP BY 1
