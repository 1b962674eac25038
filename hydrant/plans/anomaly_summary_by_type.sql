-- Per type: count, share of all flags, mean severity and confidence.
WITH g AS (
  SELECT anomaly_type, COUNT(*) AS n, AVG(severity) AS s, AVG(ml_confidence) AS c FROM anomaly_flags GROUP BY ALL
), t AS (SELECT COUNT(*) AS total FROM anomaly_flags)
SELECT anomaly_type, CAST(n AS BIGINT) AS total_anomalies,
       ((2 * n * 10000 + total) // (2 * total)) / 100.0 AS share_pct,
       s AS avg_severity, c AS avg_ml_confidence
FROM g, t
