-- Daily ward balance of the plain one-to-many hourly join of raw rows: every pump row
-- paired with every meter row of its ward-hour, unpaired pump rows kept once.
WITH pairs AS (
  SELECT p.date, p.village_ward,
         CAST(round(CASE WHEN isnan(p.liters_pumped) THEN NULL ELSE p.liters_pumped END * 100) AS BIGINT) AS pu,
         CAST(round(CASE WHEN isnan(h.liters_consumed) THEN NULL ELSE h.liters_consumed END * 100) AS BIGINT) AS cu
  FROM pump_inflow p
  LEFT JOIN household_consumption h
    ON p.date = h.date AND p.hour = h.hour AND p.village_ward = h.village_ward
),
b AS (SELECT date, village_ward, SUM(pu) AS pu, SUM(cu) AS cu FROM pairs GROUP BY date, village_ward)
SELECT date, village_ward,
       CAST(pu AS DOUBLE) / 100 AS total_pumped,
       CAST(cu AS DOUBLE) / 100 AS total_consumed,
       CAST(pu - cu AS DOUBLE) / 100 AS non_revenue_water,
       CASE WHEN pu = 0 THEN NULL
            ELSE sign(pu - cu) * sign(pu) * ((2 * abs(pu - cu) * 10000 + abs(pu)) // (2 * abs(pu))) / 100.0
       END AS leakage_pct
FROM b
