-- Per ward: night litres, confirmed and suspected leak days, night days.
SELECT village_ward,
       CAST(SUM(CAST(round(midnight_consumption * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_midnight_consumption,
       CAST(COUNT(*) FILTER (WHERE leak_status = 'CONFIRMED_LEAK') AS BIGINT) AS confirmed_leak_days,
       CAST(COUNT(*) FILTER (WHERE leak_status = 'SUSPECTED_LEAK') AS BIGINT) AS suspected_leak_days,
       CAST(COUNT(*) AS BIGINT) AS night_days
FROM {{midnight_flow}} AS mf GROUP BY village_ward
