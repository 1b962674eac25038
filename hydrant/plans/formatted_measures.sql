-- Per ward, balance measures as display text.
WITH g AS (
  SELECT village_ward,
         SUM(CAST(round(total_pumped * 100) AS BIGINT)) AS p,
         SUM(CAST(round(leakage_pct * 100) AS BIGINT)) AS xs, COUNT(leakage_pct) AS xn,
         SUM(CAST(round(waste_index_score * 100) AS BIGINT)) AS ss, COUNT(waste_index_score) AS sn
  FROM {{balance_with_waste}} AS bw GROUP BY village_ward
),
r AS (
  SELECT village_ward,
         sign(p) * ((2 * abs(p) + 100) // 200) AS litres,
         CASE WHEN xn = 0 THEN NULL ELSE sign(xs) * ((2 * abs(xs) + xn) // (2 * xn)) END AS x,
         CASE WHEN sn = 0 THEN NULL ELSE sign(ss) * ((2 * abs(ss) + sn) // (2 * sn)) END AS s
  FROM g
)
SELECT village_ward,
       format('{:,}', CAST(litres AS BIGINT)) AS total_pumped_text,
       CAST(CAST(x AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2))::VARCHAR || '%' AS avg_leakage_pct_text,
       CAST(CAST(s AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2))::VARCHAR AS waste_index_score_text
FROM r
