-- Mean rounded demand and ward-hours per rank position.
SELECT demand_rank,
       SUM(CAST(round(avg_consumption * 100) AS BIGINT)) / (COUNT(avg_consumption) * 100.0) AS avg_consumption,
       CAST(COUNT(*) AS BIGINT) AS ward_hours
FROM {{peak_demand}} AS pd GROUP BY demand_rank
