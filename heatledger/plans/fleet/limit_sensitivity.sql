WITH widened AS (
    SELECT *, unnest([-1.0, -0.5, 0.0, 0.5, 1.0]) AS margin FROM $judged_readings
), cycles AS (
    SELECT lote_id, margin,
           count(*) FILTER (off_pressure OR temperatura < temperatura_minima - margin
                            OR temperatura > temperatura_maxima + margin) AS alerts
    FROM widened
    GROUP BY ciclo_id, lote_id, margin
)
SELECT producto, margin,
       count(*) FILTER (alerts = 0) AS lotes_aprobados,
       count(*) FILTER (alerts IN (1, 2)) AS lotes_observados,
       count(*) FILTER (alerts > 2) AS lotes_rechazados
FROM cycles JOIN lote USING (lote_id)
GROUP BY ALL
