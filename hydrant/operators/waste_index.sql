-- Waste band and score of each ward-day from its rounded loss percentage.
SELECT date, village_ward, leakage_pct,
       CASE WHEN leakage_pct > 30 THEN 'CRITICAL' WHEN leakage_pct > 20 THEN 'HIGH'
            WHEN leakage_pct > 10 THEN 'MODERATE' ELSE 'ACCEPTABLE' END AS waste_category,
       CASE WHEN leakage_pct IS NULL THEN NULL ELSE
         sign(CAST(round(leakage_pct * 100) AS BIGINT))
         * ((2 * abs(CAST(round(leakage_pct * 100) AS BIGINT)) + 20) // 40) / 100.0 END AS waste_index_score
FROM {{water_balance}} AS wb
