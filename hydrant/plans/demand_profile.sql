-- Each ward's ranked hours and the unweighted cross-ward mean per hour.
SELECT 'WARD' AS scope, hour, village_ward, avg_consumption, demand_rank FROM {{peak_demand}} AS a
UNION ALL
SELECT 'ALL', hour, CAST(NULL AS VARCHAR),
       SUM(CAST(round(avg_consumption * 100) AS BIGINT)) / (COUNT(avg_consumption) * 100.0),
       CAST(NULL AS BIGINT)
FROM {{peak_demand}} AS b GROUP BY hour
