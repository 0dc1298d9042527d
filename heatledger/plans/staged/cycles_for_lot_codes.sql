SELECT codigo AS lote, ciclo_id, autoclave_id, inicio, fin
FROM lote JOIN ciclo_esterilizacion USING (lote_id)
WHERE codigo IN (SELECT lote_id FROM $stripped_lots)
