WITH runs AS (
    SELECT *, count(*) FILTER (NOT alert) OVER in_order AS run,
           lead(fecha_hora) OVER in_order AS next_reading
    FROM $judged_readings
    WINDOW in_order AS (PARTITION BY ciclo_id ORDER BY fecha_hora)
)
SELECT ciclo_id, min(fecha_hora) AS started, max(fecha_hora) AS ended, count(*) AS alerts,
       max(deviation) AS max_deviation, arg_max_null(next_reading, fecha_hora) AS recovered_at
FROM runs
WHERE alert
GROUP BY ciclo_id, run
