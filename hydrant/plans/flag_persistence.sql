-- Runs of consecutive flagged hours per ward and the longest run (earliest on ties).
WITH h AS (
  SELECT DISTINCT village_ward, (date - DATE '1970-01-01') * 24 + hour AS t
  FROM anomaly_flags
  WHERE date IS NOT NULL AND village_ward IS NOT NULL AND hour BETWEEN 0 AND 23
),
g AS (SELECT village_ward, t, t - row_number() OVER (PARTITION BY village_ward ORDER BY t) AS grp FROM h),
r AS (SELECT village_ward, grp, COUNT(*) AS len, MIN(t) AS start FROM g GROUP BY ALL),
b AS (
  SELECT village_ward, SUM(len) AS flagged_hours, COUNT(*) AS runs,
         arg_max(start, len * 1000000000 - start) AS best_start, MAX(len) AS best_len
  FROM r GROUP BY village_ward
)
SELECT village_ward, CAST(flagged_hours AS BIGINT) AS flagged_hours, CAST(runs AS BIGINT) AS runs,
       CAST(best_len AS BIGINT) AS longest_run_hours,
       CAST(DATE '1970-01-01' + CAST(best_start // 24 AS INTEGER) AS TIMESTAMP) + to_hours(CAST(best_start % 24 AS BIGINT))
         AS longest_run_start
FROM b
