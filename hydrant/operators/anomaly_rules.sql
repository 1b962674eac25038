-- Rule-based anomaly type of every ward-hour and pumped volume, first match wins.
SELECT date, hour, village_ward, liters_pumped, total_consumed,
       CASE WHEN (hour IN (22, 23) OR hour BETWEEN 0 AND 5) AND total_consumed > 20 THEN 'midnight_flow'
            WHEN CAST(round(total_consumed * 100) AS BIGINT) * 10 > CAST(round(liters_pumped * 100) AS BIGINT) * 13
              THEN 'meter_spike'
            WHEN liters_pumped = 0 AND hour BETWEEN 6 AND 19 THEN 'pump_dropout'
            ELSE 'unclassified' END AS anomaly_type
FROM {{hourly_loss}} AS hl
