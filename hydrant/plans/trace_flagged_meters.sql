-- Per flagged consumption incident, the three meters furthest above their mean reading at that
-- hour of day on all other dates.
WITH r AS ({{clean_meter_readings}}),
i AS (
  SELECT DISTINCT date, hour, anomaly_type,
         CASE WHEN lower(substr(trim(village_ward), 1, 5)) IN ('ward_', 'ward ')
              THEN 'Ward_' || upper(substr(trim(village_ward), 6, 1)) || lower(substr(trim(village_ward), 7))
              ELSE trim(village_ward) END AS village_ward
  FROM anomaly_flags WHERE anomaly_type IN ('meter_spike', 'midnight_flow')
),
h AS (
  SELECT meter_id, hour, SUM(CAST(round(liters_consumed * 100) AS BIGINT)) AS s, COUNT(*) AS n FROM r
  GROUP BY meter_id, hour
),
e AS (
  SELECT r.date, r.hour, r.village_ward, i.anomaly_type, r.meter_id, r.household_id, r.liters_consumed,
         CAST(h.s - CAST(round(r.liters_consumed * 100) AS BIGINT) AS DOUBLE) / ((h.n - 1) * 100) AS usual_liters,
         CAST(CAST(round(r.liters_consumed * 100) AS BIGINT) * h.n - h.s AS DOUBLE) / ((h.n - 1) * 100) AS excess_liters
  FROM r JOIN i ON r.date = i.date AND r.hour = i.hour AND r.village_ward = i.village_ward
  JOIN h ON h.meter_id = r.meter_id AND h.hour = r.hour
  WHERE h.n > 1
),
k AS (
  SELECT *, CAST(rank() OVER (PARTITION BY date, hour, village_ward, anomaly_type ORDER BY excess_liters DESC) AS BIGINT)
         AS rank
  FROM e WHERE excess_liters > 0
)
SELECT * FROM k WHERE rank <= 3
