-- Daily ward balance, each litre counted once: meter rows are kept when some pump
-- row shares their (date, hour, village_ward); volumes in exact centilitres.
WITH p AS (
  SELECT date, village_ward,
         CAST(round(CASE WHEN isnan(liters_pumped) THEN NULL ELSE liters_pumped END * 100) AS BIGINT) AS pu
  FROM pump_inflow
),
m AS (
  SELECT date, village_ward,
         CAST(round(CASE WHEN isnan(liters_consumed) THEN NULL ELSE liters_consumed END * 100) AS BIGINT) AS cu
  FROM household_consumption h
  WHERE EXISTS (SELECT 1 FROM pump_inflow q
                WHERE q.date = h.date AND q.hour = h.hour AND q.village_ward = h.village_ward)
),
pd AS (SELECT date, village_ward, SUM(pu) AS pu FROM p GROUP BY date, village_ward),
md AS (SELECT date, village_ward, SUM(cu) AS cu FROM m GROUP BY date, village_ward),
b AS (
  SELECT pd.date, pd.village_ward, pd.pu, md.cu
  FROM pd LEFT JOIN md ON pd.date = md.date AND pd.village_ward = md.village_ward
)
SELECT date, village_ward,
       CAST(pu AS DOUBLE) / 100 AS total_pumped,
       CAST(cu AS DOUBLE) / 100 AS total_consumed,
       CAST(pu - cu AS DOUBLE) / 100 AS non_revenue_water,
       CASE WHEN pu = 0 THEN NULL
            ELSE sign(pu - cu) * sign(pu) * ((2 * abs(pu - cu) * 10000 + abs(pu)) // (2 * abs(pu))) / 100.0
       END AS leakage_pct
FROM b
