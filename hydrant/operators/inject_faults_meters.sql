-- Every meter reading with the planned meter faults planted: the last matching 'set' fault
-- replaces the value, later matching 'scale' faults multiply it.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM household_consumption),
m AS (
  SELECT r.rid, f.fault_id, f.action, f.value
  FROM r JOIN fault_plan f
    ON f.target = 'meter' AND f.village_ward = r.village_ward AND f.fault_date = r.date
   AND r.hour BETWEEN f.hour_from AND f.hour_to AND (f.device_id IS NULL OR f.device_id = r.meter_id)
),
s AS (SELECT rid, MAX(fault_id) FILTER (WHERE action = 'set') AS sid FROM m GROUP BY rid),
a AS (
  SELECT m.rid, s.sid,
         MAX(CASE WHEN m.action = 'set' AND m.fault_id = s.sid THEN m.value END) AS set_value,
         product(CASE WHEN m.action = 'scale' AND (s.sid IS NULL OR m.fault_id > s.sid) THEN m.value END) AS factor,
         COUNT(*) FILTER (WHERE m.action = 'scale' AND (s.sid IS NULL OR m.fault_id > s.sid)) AS n_scale
  FROM m JOIN s USING (rid) GROUP BY m.rid, s.sid
)
SELECT date, hour, village_ward, meter_id, household_id,
       CASE WHEN a.rid IS NULL THEN r.liters_consumed
            ELSE (CASE WHEN a.sid IS NOT NULL THEN a.set_value ELSE r.liters_consumed END)
                 * (CASE WHEN a.n_scale > 0 THEN a.factor ELSE 1 END)
       END AS liters_consumed
FROM r LEFT JOIN a USING (rid)
