-- Cycles that have readings, with their totals; temperatures are summed in thousandths.
SELECT ciclo_id, lote_id, autoclave_id, inicio, fin, temperatura_minima, temperatura_maxima,
       count(*) AS readings,
       count(*) FILTER (alert) AS alerts,
       max(deviation) AS max_deviation,
       sum((temperatura * 1000)::BIGINT) AS heat,
       CASE WHEN alerts = 0 THEN 'APROBADO' WHEN alerts <= 2 THEN 'OBSERVADO'
            ELSE 'RECHAZADO' END AS estado
FROM $judged_readings
GROUP BY ciclo_id, lote_id, autoclave_id, inicio, fin, temperatura_minima, temperatura_maxima
