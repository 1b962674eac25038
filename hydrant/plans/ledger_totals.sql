-- One row of every headline measure.
SELECT
  (SELECT SUM(CAST(round(total_pumped * 100) AS BIGINT)) / 100.0 FROM {{water_balance}} AS a) AS total_pumped,
  (SELECT SUM(CAST(round(total_consumed * 100) AS BIGINT)) / 100.0 FROM {{water_balance}} AS b) AS total_consumed,
  (SELECT SUM(CAST(round(non_revenue_water * 100) AS BIGINT)) / 100.0 FROM {{water_balance}} AS c)
    AS total_non_revenue_water,
  (SELECT SUM(CAST(round(leakage_pct * 100) AS BIGINT)) / (COUNT(leakage_pct) * 100.0) FROM {{waste_index}} AS d)
    AS avg_leakage_pct,
  (SELECT SUM(CAST(round(waste_index_score * 100) AS BIGINT)) / (COUNT(waste_index_score) * 100.0)
     FROM {{waste_index}} AS e) AS waste_index_score,
  (SELECT SUM(CAST(round(midnight_consumption * 100) AS BIGINT)) / 100.0 FROM {{midnight_flow}} AS f)
    AS total_midnight_consumption,
  (SELECT CAST(COUNT(*) FILTER (WHERE leak_status = 'CONFIRMED_LEAK') AS BIGINT) FROM {{midnight_flow}} AS g)
    AS confirmed_leak_days,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM anomaly_flags) AS total_anomalies,
  (SELECT AVG(severity) FROM anomaly_flags) AS avg_severity,
  (SELECT AVG(ml_confidence) FROM anomaly_flags) AS avg_ml_confidence,
  (SELECT SUM(CAST(round(avg_consumption * 100) AS BIGINT)) / (COUNT(avg_consumption) * 100.0)
     FROM {{peak_demand}} AS h) AS avg_demand
