-- Per day: night litres across wards and ward-days with a confirmed leak.
SELECT date,
       CAST(SUM(CAST(round(midnight_consumption * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_midnight_consumption,
       CAST(COUNT(*) FILTER (WHERE leak_status = 'CONFIRMED_LEAK') AS BIGINT) AS confirmed_leak_days
FROM {{midnight_flow}} AS mf GROUP BY date
