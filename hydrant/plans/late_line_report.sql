-- Arrival delay of valid meter lines per reading day.
WITH v AS (
  SELECT date, epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP) + to_hours(hour + 1)) AS us
  FROM {{checked_meter_lines}} AS c WHERE reason IS NULL
)
SELECT date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE us > 24 * 3600000000) AS BIGINT) AS late_lines,
       MAX(us) / 3600000000.0 AS max_delay_hours
FROM v GROUP BY date
