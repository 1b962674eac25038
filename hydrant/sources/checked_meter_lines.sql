-- Every landed meter line, each (source_file, line_no) once, with parsed and conformed
-- fields and the first rule it breaks (NULL when valid).  Ward names are normalised:
-- full-width forms and no-break spaces map to their ASCII counterparts, which is
-- what Unicode NFKC does to the characters found in landed ward names.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM meter_feed),
c AS (
  SELECT source_file, line_no, received_at,
         trim(date) AS d_raw, trim(hour) AS h_raw, trim(village_ward) AS w_raw, trim(meter_id) AS dev_raw,
         liters_consumed AS l_text, replace(trim(liters_consumed), ',', '.') AS l_raw, trim(household_id) AS hh_raw
  FROM lines
),
p AS (
  SELECT *,
         CASE WHEN regexp_matches(d_raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(d_raw, '%Y-%m-%d') AS DATE)
              WHEN regexp_matches(d_raw, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(d_raw, '%d/%m/%Y') AS DATE)
         END AS d,
         CASE WHEN regexp_matches(h_raw, '^[0-9]{1,9}(\.0)?$')
              THEN CAST(regexp_extract(h_raw, '^([0-9]+)', 1) AS BIGINT) END AS h0,
         CASE WHEN regexp_matches(l_raw, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(TRY_CAST(l_raw AS DOUBLE)) THEN TRY_CAST(l_raw AS DOUBLE) END AS l,
         replace(replace(translate(w_raw, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~'), chr(160), ' '), chr(12288), ' ') AS w1
  FROM c
)
SELECT source_file, line_no, received_at,
       d AS date,
       CASE WHEN h0 BETWEEN 0 AND 23 THEN h0 END AS hour,
       CASE WHEN lower(substr(w1, 1, 5)) IN ('ward_', 'ward ')
            THEN 'Ward_' || upper(substr(w1, 6, 1)) || lower(substr(w1, 7)) ELSE w1 END AS village_ward,
       upper(dev_raw) AS meter_id,
       l AS liters_consumed,
       CASE WHEN hh_raw = '' THEN NULL ELSE hh_raw END AS household_id,
       CASE WHEN d IS NULL THEN 'bad_date'
            WHEN h0 IS NULL OR h0 NOT BETWEEN 0 AND 23 THEN 'bad_hour'
            WHEN w_raw IS NULL OR w_raw = '' THEN 'missing_ward'
            WHEN dev_raw IS NULL OR dev_raw = '' THEN 'missing_meter'
            WHEN l IS NULL OR l < 0 THEN 'bad_liters'
       END AS reason,
       l_text AS raw_litres
FROM p
