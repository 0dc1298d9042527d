WITH sent AS (
    SELECT * FROM batch_readings JOIN $stripped_lots USING (batch_id, lot_pos)
    WHERE batch_id IN $valid_batches
), versions AS (
    SELECT batch_id, lot_pos, lote_id, 'report' AS side, COLUMNS('temperatura|presion') FROM sent
    UNION ALL
    SELECT batch_id, lot_pos, lote_id, 'store',
           COLUMNS('temperatura|presion')::VARCHAR::DECIMAL(38, 3)::DOUBLE
    FROM sent
    QUALIFY reading_pos = max(reading_pos) OVER (PARTITION BY batch_id, lot_pos, fecha_hora)
)
SELECT batch_id, lot_pos, lote_id,
       count(*) FILTER (side = 'report') AS report_alerts,
       count(*) FILTER (side = 'store') AS store_alerts,
       CASE WHEN report_alerts = 0 THEN 'APROBADO' WHEN report_alerts <= 2 THEN 'OBSERVADO'
            ELSE 'RECHAZADO' END AS report_estado,
       CASE WHEN store_alerts = 0 THEN 'APROBADO' WHEN store_alerts <= 2 THEN 'OBSERVADO'
            ELSE 'RECHAZADO' END AS store_estado
FROM versions
WHERE NOT (temperatura BETWEEN temperatura_minima AND temperatura_maxima
           AND presion BETWEEN presion_minima AND presion_maxima)
GROUP BY batch_id, lot_pos, lote_id
HAVING report_alerts <> store_alerts
