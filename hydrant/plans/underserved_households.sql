-- Each household's litres against the mean of its ward's households in the same hours.
WITH h AS (
  SELECT date, hour, village_ward, household_id, SUM(CAST(round(liters_consumed * 100) AS BIGINT)) AS u
  FROM {{clean_meter_readings}} AS r
  WHERE village_ward IS NOT NULL AND household_id IS NOT NULL
  GROUP BY date, hour, village_ward, household_id
),
w AS (SELECT date, hour, village_ward, CAST(SUM(u) AS DOUBLE) / COUNT(*) AS m FROM h GROUP BY date, hour, village_ward),
d AS (
  SELECT h.village_ward, h.household_id, h.date, CAST(SUM(h.u) AS DOUBLE) AS u, SUM(w.m) AS m
  FROM h JOIN w ON h.date = w.date AND h.hour = w.hour AND h.village_ward = w.village_ward
  GROUP BY h.village_ward, h.household_id, h.date
)
SELECT village_ward, household_id, CAST(COUNT(*) AS BIGINT) AS days_read, SUM(u) / 100 AS liters_consumed,
       SUM(m) / 100 AS ward_liters, CASE WHEN SUM(m) > 0 THEN SUM(u) / SUM(m) END AS share,
       CAST(COUNT(*) FILTER (WHERE 2 * u < m - 0.0000001) AS BIGINT) AS low_days
FROM d GROUP BY village_ward, household_id
