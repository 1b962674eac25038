-- Day-over-day loss change per ward and the run of calendar days in a row above 20 percent.
WITH b AS (
  SELECT date, village_ward, leakage_pct, COALESCE(leakage_pct > 20, false) AS above
  FROM {{water_balance}} AS wb WHERE date IS NOT NULL AND village_ward IS NOT NULL
),
-- Days above the threshold of one run have the same date minus rank.
r AS (
  SELECT date, village_ward, date - CAST(row_number() OVER (PARTITION BY village_ward ORDER BY date) AS INTEGER) AS run
  FROM b WHERE above
),
n AS (SELECT date, village_ward, row_number() OVER (PARTITION BY village_ward, run ORDER BY date) AS days FROM r)
SELECT b.date, b.village_ward, b.leakage_pct, p.leakage_pct AS prev_leakage_pct,
       (CAST(round(b.leakage_pct * 100) AS BIGINT) - CAST(round(p.leakage_pct * 100) AS BIGINT)) / 100.0 AS change_pct,
       CAST(COALESCE(n.days, 0) AS BIGINT) AS days_above_threshold
FROM b LEFT JOIN b AS p ON b.village_ward = p.village_ward AND b.date = p.date + 1
       LEFT JOIN n ON b.village_ward = n.village_ward AND b.date = n.date
