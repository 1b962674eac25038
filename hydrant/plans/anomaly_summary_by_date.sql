-- Per day: count of flags, distinct flagged wards, mean severity and confidence.
SELECT date, CAST(COUNT(*) AS BIGINT) AS total_anomalies, CAST(COUNT(DISTINCT village_ward) AS BIGINT) AS wards_flagged,
       AVG(severity) AS avg_severity, AVG(ml_confidence) AS avg_ml_confidence
FROM anomaly_flags GROUP BY date
