SELECT staged.batch_id, staged.lot_pos, lote.codigo AS lote,
       count(*) FILTER (fecha_hora < staged.inicio) AS readings_before,
       count(*) FILTER (fecha_hora > staged.fin) AS readings_after,
       min(fecha_hora) AS first_reading, max(fecha_hora) AS last_reading
FROM lote
JOIN ciclo_esterilizacion USING (lote_id)
JOIN lectura USING (ciclo_id)
JOIN $stripped_lots staged ON staged.lote_id = lote.codigo
GROUP BY ALL
HAVING readings_before + readings_after > 0
