WITH days AS (
    SELECT autoclave_id, (fecha_hora AT TIME ZONE 'UTC')::DATE AS day,
           count(*) AS readings, count(*) FILTER (alert) AS alerts
    FROM $judged_readings
    GROUP BY ALL
)
SELECT today.*, sum(past.readings)::BIGINT AS readings_7d, sum(past.alerts)::BIGINT AS alerts_7d,
       sum(past.alerts) / sum(past.readings) AS alert_rate_7d
FROM days today
JOIN days past
  ON past.autoclave_id = today.autoclave_id AND past.day BETWEEN today.day - 6 AND today.day
GROUP BY ALL
