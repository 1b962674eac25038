-- Ward-days above or within a 20 percent leakage threshold.
SELECT date, village_ward, leakage_pct,
       CASE WHEN leakage_pct > 20 THEN 'ABOVE THRESHOLD' ELSE 'WITHIN LIMIT' END AS leakage_alert_status
FROM {{water_balance}} AS wb
