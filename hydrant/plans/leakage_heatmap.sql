-- Per ward: mean loss percentage and waste score, and days per waste band.
SELECT village_ward,
       SUM(CAST(round(leakage_pct * 100) AS BIGINT)) / (COUNT(leakage_pct) * 100.0) AS avg_leakage_pct,
       SUM(CAST(round(waste_index_score * 100) AS BIGINT)) / (COUNT(waste_index_score) * 100.0) AS waste_index_score,
       CAST(COUNT(*) FILTER (WHERE waste_category = 'CRITICAL') AS BIGINT) AS critical_days,
       CAST(COUNT(*) FILTER (WHERE waste_category = 'HIGH') AS BIGINT) AS high_days,
       CAST(COUNT(*) FILTER (WHERE waste_category = 'MODERATE') AS BIGINT) AS moderate_days,
       CAST(COUNT(*) FILTER (WHERE waste_category = 'ACCEPTABLE') AS BIGINT) AS acceptable_days
FROM {{waste_index}} AS wi GROUP BY village_ward
