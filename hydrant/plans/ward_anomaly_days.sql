-- Per ward: ward-days, flagged ward-days, flagged critical ward-days, worst severity.
WITH d AS (SELECT * FROM {{waste_index}} AS wi),
f AS (SELECT date, village_ward, MAX(severity) AS m FROM anomaly_flags GROUP BY ALL)
SELECT d.village_ward, CAST(COUNT(*) AS BIGINT) AS ward_days,
       CAST(COUNT(f.m) AS BIGINT) AS flagged_days,
       CAST(COUNT(f.m) FILTER (WHERE d.waste_category = 'CRITICAL') AS BIGINT) AS critical_flagged_days,
       MAX(f.m) AS max_severity
FROM d LEFT JOIN f ON d.date = f.date AND d.village_ward = f.village_ward
GROUP BY d.village_ward
