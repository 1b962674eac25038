-- Each ward-night's flow against the median of the ward's previous 14 nights.
WITH n AS (
  SELECT date, village_ward, midnight_consumption FROM {{midnight_flow}} AS mf
  WHERE date IS NOT NULL AND village_ward IS NOT NULL
)
SELECT a.date, a.village_ward, a.midnight_consumption,
       (SELECT median(b.midnight_consumption) FROM n b
        WHERE b.village_ward = a.village_ward AND b.date BETWEEN a.date - 14 AND a.date - 1) AS usual_night,
       (SELECT CAST(COUNT(b.midnight_consumption) AS BIGINT) FROM n b
        WHERE b.village_ward = a.village_ward AND b.date BETWEEN a.date - 14 AND a.date - 1) AS nights_in_baseline,
       a.midnight_consumption - (SELECT median(b.midnight_consumption) FROM n b
        WHERE b.village_ward = a.village_ward AND b.date BETWEEN a.date - 14 AND a.date - 1) AS excess_litres
FROM n a
