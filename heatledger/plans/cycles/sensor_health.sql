WITH steps AS (
    SELECT ciclo_id, temperatura,
           epoch_us(fecha_hora) - epoch_us(lag(fecha_hora) OVER in_order) AS gap,
           row_number() OVER in_order
               - row_number() OVER (PARTITION BY ciclo_id, temperatura ORDER BY fecha_hora) AS run
    FROM lectura
    WINDOW in_order AS (PARTITION BY ciclo_id ORDER BY fecha_hora)
)
SELECT ciclo_id, count(*) AS readings, max(gap) AS longest_gap_us,
       count(*) FILTER (gap > 900000000) AS long_gaps, max(run_length) AS longest_flat_run
FROM (SELECT *, count(*) OVER (PARTITION BY ciclo_id, temperatura, run) AS run_length FROM steps)
GROUP BY ciclo_id
HAVING long_gaps > 0 OR longest_flat_run >= 6
