-- The seven unscaled model features of every ward-hour and pumped volume.
SELECT date, hour, village_ward,
       COALESCE(liters_pumped, 0) AS liters_pumped,
       COALESCE(total_consumed, 0) AS total_consumed,
       COALESCE(loss, 0) AS loss,
       COALESCE(CASE WHEN liters_pumped + 1 = 0 THEN NULL ELSE loss / (liters_pumped + 1) END, 0) AS loss_ratio,
       COALESCE(sin(2 * pi() * hour / 24), 0) AS hour_sin,
       COALESCE(cos(2 * pi() * hour / 24), 0) AS hour_cos,
       CAST(CASE WHEN hour BETWEEN 22 AND 24 OR hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS BIGINT) AS is_night
FROM {{hourly_loss}} AS hl
