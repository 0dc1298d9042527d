SELECT lote, autoclave, alerts AS cantidad_alertas, max_deviation AS mayor_desviacion_temperatura,
       row_number() OVER (ORDER BY alerts DESC, lote) AS row_pos
FROM $judged_cycles JOIN $coded_cycles USING (ciclo_id)
WHERE alerts > 0 AND lote IS NOT NULL AND autoclave IS NOT NULL
