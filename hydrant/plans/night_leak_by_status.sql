-- Ward-days and night litres per leak status.
SELECT leak_status, CAST(COUNT(*) AS BIGINT) AS ward_days,
       CAST(SUM(CAST(round(midnight_consumption * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_midnight_consumption
FROM {{midnight_flow}} AS mf GROUP BY leak_status
