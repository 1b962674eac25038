-- Pump schedule advice of each ward-day from its loss percentage.
SELECT date, village_ward, leakage_pct,
       CASE WHEN leakage_pct > 30 THEN 'PUMP ON — CRITICAL LOSS DETECTED'
            WHEN leakage_pct > 20 THEN 'PUMP ON — HIGH LOSS, INVESTIGATE'
            WHEN leakage_pct > 10 THEN 'PUMP STANDBY — MODERATE LOSS'
            ELSE 'PUMP STANDBY — NORMAL' END AS recommendation
FROM {{water_balance}} AS wb
