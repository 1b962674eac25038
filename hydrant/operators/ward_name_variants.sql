-- Stored ward spellings that differ from the conformed name, per table, with row counts.  Full-width
-- forms and no-break spaces map to ASCII, which is what NFKC does to the characters ward names hold.
WITH s AS (
  SELECT 'household_consumption' AS table_name, village_ward, COUNT(*) AS n
  FROM household_consumption WHERE village_ward IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'pump_inflow', village_ward, COUNT(*) FROM pump_inflow WHERE village_ward IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT table_name, village_ward,
         replace(replace(translate(trim(village_ward), '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~'), chr(160), ' '), chr(12288), ' ') AS w1, n
  FROM s
),
f AS (
  SELECT table_name, village_ward AS stored_ward,
         CASE WHEN lower(substr(w1, 1, 5)) IN ('ward_', 'ward ')
              THEN 'Ward_' || upper(substr(w1, 6, 1)) || lower(substr(w1, 7)) ELSE w1 END AS conformed_ward,
         CAST(n AS BIGINT) AS rows
  FROM c
)
SELECT * FROM f WHERE stored_ward <> conformed_ward
