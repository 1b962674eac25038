-- Ward-days holding more than 0.2 percent of all stored flags, counted exactly.
WITH c AS (SELECT date, village_ward, COUNT(*) AS n FROM anomaly_flags GROUP BY ALL),
t AS (SELECT COUNT(*) AS total FROM anomaly_flags)
SELECT date, village_ward, CAST(n AS BIGINT) AS flags_estimate FROM c, t WHERE n > 0.002 * total
