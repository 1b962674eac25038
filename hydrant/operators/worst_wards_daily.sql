-- Per day, the three wards with the highest loss percentage, ties kept.
SELECT date, village_ward, leakage_pct, waste_category, loss_rank
FROM (
  SELECT date, village_ward, leakage_pct,
         CASE WHEN leakage_pct > 30 THEN 'CRITICAL' WHEN leakage_pct > 20 THEN 'HIGH'
              WHEN leakage_pct > 10 THEN 'MODERATE' ELSE 'ACCEPTABLE' END AS waste_category,
         CAST(rank() OVER (PARTITION BY date ORDER BY leakage_pct DESC) AS BIGINT) AS loss_rank
  FROM {{water_balance}} AS wb
  WHERE date IS NOT NULL AND village_ward IS NOT NULL AND leakage_pct IS NOT NULL
) AS r
WHERE loss_rank <= 3
