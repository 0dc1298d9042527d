WITH placed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, fecha_hora AT TIME ZONE 'UTC')
              - to_minutes(unnest([0, 30])) AS opened
    FROM $accepted_messages
)
SELECT autoclave_id, opened AT TIME ZONE 'UTC' AS window_start,
       count(*) AS readings, count(*) FILTER (alert) AS alerts,
       avg(temperatura) AS mean_temperature, min(temperatura) AS min_temperature,
       max(temperatura) AS max_temperature, max(presion) AS max_pressure
FROM placed
GROUP BY ALL
