WITH usable AS (
    SELECT * FROM $rounded_lots ANTI JOIN $interval_conflicts USING (batch_id, lot_pos)
    WHERE length(lote_id) BETWEEN 1 AND 50 AND length(autoclave) BETWEEN 1 AND 30
      AND producto <> '' AND fin > inicio AND temperatura_minima <= temperatura_maxima
      AND presion_minima BETWEEN 0 AND presion_maxima
), sent_headers AS (
    SELECT lote_id AS lote, producto, autoclave, inicio, fin FROM usable
    QUALIFY row_number() OVER (PARTITION BY lote_id ORDER BY batch_id DESC, lot_pos DESC) = 1
), headers AS (
    FROM sent_headers
    UNION ALL
    SELECT lote, producto, autoclave, inicio, fin FROM $coded_cycles ANTI JOIN sent_headers USING (lote)
), sent AS (
    SELECT lote, fecha_hora, temperatura, presion
    FROM $rounded_readings JOIN usable USING (batch_id, lot_pos) JOIN headers ON lote = lote_id
    WHERE fecha_hora BETWEEN headers.inicio AND headers.fin
      AND temperatura IS NOT NULL AND presion >= 0
    QUALIFY row_number() OVER (PARTITION BY lote, fecha_hora
                               ORDER BY batch_id DESC, lot_pos DESC, reading_pos DESC) = 1
), held AS (
    SELECT codigo AS lote, fecha_hora, temperatura, presion
    FROM $judged_readings JOIN lote USING (lote_id)
)
SELECT * FROM (FROM sent UNION ALL FROM held ANTI JOIN sent USING (lote, fecha_hora))
JOIN headers USING (lote)
