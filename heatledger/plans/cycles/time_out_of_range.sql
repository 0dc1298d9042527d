WITH steps AS (
    SELECT *, epoch_us(coalesce(lead(fecha_hora) OVER in_order, fin, fecha_hora))
                  - epoch_us(fecha_hora) AS held
    FROM $judged_readings
    WHERE inside
    WINDOW in_order AS (PARTITION BY ciclo_id ORDER BY fecha_hora)
)
SELECT ciclo_id, sum(held)::BIGINT AS covered_us,
       sum(if(cold, held, 0))::BIGINT AS cold_us,
       sum(if(hot, held, 0))::BIGINT AS hot_us,
       sum(if(off_pressure, held, 0))::BIGINT AS pressure_us,
       sum(if(alert, held, 0))::BIGINT AS alert_us
FROM steps
GROUP BY ciclo_id
