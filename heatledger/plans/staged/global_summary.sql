WITH lots AS (
    SELECT batch_id, count(*) FILTER (clasificacion <> 'NORMAL') AS alerts
    FROM $classify_readings
    WHERE batch_id IN $valid_batches
    GROUP BY batch_id, lot_pos
)
SELECT batch_id, count(*) AS total_lotes,
       count(*) FILTER (alerts = 0) AS lotes_aprobados,
       count(*) FILTER (alerts IN (1, 2)) AS lotes_observados,
       count(*) FILTER (alerts > 2) AS lotes_rechazados
FROM lots
GROUP BY batch_id
