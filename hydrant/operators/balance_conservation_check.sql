-- Balance totals against the raw inputs, in exact centilitres.
WITH pu AS (
  SELECT COALESCE(SUM(CAST(round(CASE WHEN isnan(liters_pumped) THEN NULL ELSE liters_pumped END * 100) AS BIGINT)), 0) AS v
  FROM pump_inflow
),
cu AS (
  SELECT COALESCE(SUM(CAST(round(CASE WHEN isnan(liters_consumed) THEN NULL ELSE liters_consumed END * 100) AS BIGINT)), 0) AS v
  FROM household_consumption
),
un AS (
  SELECT COALESCE(SUM(CAST(round(CASE WHEN isnan(liters_consumed) THEN NULL ELSE liters_consumed END * 100) AS BIGINT)), 0) AS v
  FROM household_consumption h
  WHERE NOT EXISTS (SELECT 1 FROM pump_inflow q
                    WHERE q.date = h.date AND q.hour = h.hour AND q.village_ward = h.village_ward)
),
bl AS (
  SELECT COALESCE(SUM(CAST(round(total_pumped * 100) AS BIGINT)), 0) AS p,
         COALESCE(SUM(CAST(round(total_consumed * 100) AS BIGINT)), 0) AS c
  FROM {{water_balance}} AS wb
)
SELECT CAST(pu.v AS DOUBLE) / 100 AS pumped_input,
       CAST(bl.p AS DOUBLE) / 100 AS pumped_balance,
       CAST(cu.v AS DOUBLE) / 100 AS consumed_input,
       CAST(bl.c AS DOUBLE) / 100 AS consumed_balance,
       CAST(un.v AS DOUBLE) / 100 AS consumed_unmatched,
       (pu.v = bl.p AND cu.v = bl.c + un.v) AS ok
FROM pu, cu, un, bl
