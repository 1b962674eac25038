-- Network totals per day and over all ward-days.
WITH b AS (
  SELECT date, CAST(round(total_pumped * 100) AS BIGINT) AS p, CAST(round(total_consumed * 100) AS BIGINT) AS c,
         CAST(round(non_revenue_water * 100) AS BIGINT) AS n, CAST(round(leakage_pct * 100) AS BIGINT) AS x
  FROM {{water_balance}} AS wb
)
SELECT date, false AS is_total, CAST(COUNT(*) AS BIGINT) AS ward_days,
       SUM(p) / 100.0 AS total_pumped, SUM(c) / 100.0 AS total_consumed, SUM(n) / 100.0 AS total_non_revenue_water,
       SUM(x) / (COUNT(x) * 100.0) AS avg_leakage_pct
FROM b GROUP BY date
UNION ALL
SELECT NULL, true, CAST(COUNT(*) AS BIGINT), SUM(p) / 100.0, SUM(c) / 100.0, SUM(n) / 100.0,
       SUM(x) / (COUNT(x) * 100.0)
FROM b
