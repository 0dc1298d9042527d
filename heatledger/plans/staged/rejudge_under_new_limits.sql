WITH proposed AS (
    SELECT lote_id AS codigo, batch_id, COLUMNS('_m(in|ax)ima')::VARCHAR::DECIMAL(38, 3)
    FROM $stripped_lots
    WHERE isfinite(COLUMNS('_m(in|ax)ima'))
    QUALIFY row_number() OVER (PARTITION BY lote_id ORDER BY batch_id DESC, lot_pos DESC) = 1
)
SELECT codigo AS lote, batch_id,
       count(*) FILTER (alert) AS alerts_before,
       count(*) FILTER (NOT (temperatura BETWEEN p.temperatura_minima AND p.temperatura_maxima
                             AND presion BETWEEN p.presion_minima AND p.presion_maxima))
           AS alerts_after,
       CASE WHEN alerts_before = 0 THEN 'APROBADO' WHEN alerts_before <= 2 THEN 'OBSERVADO'
            ELSE 'RECHAZADO' END AS estado_before,
       CASE WHEN alerts_after = 0 THEN 'APROBADO' WHEN alerts_after <= 2 THEN 'OBSERVADO'
            ELSE 'RECHAZADO' END AS estado_after
FROM $judged_readings JOIN lote USING (lote_id) JOIN proposed p USING (codigo)
GROUP BY codigo, batch_id
HAVING estado_before <> estado_after
