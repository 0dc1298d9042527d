SELECT 'cycle_without_lot' AS rule, ciclo_id AS row_id, lote_id AS parent_id
FROM ciclo_esterilizacion ANTI JOIN lote USING (lote_id)
UNION ALL
SELECT 'cycle_without_autoclave', ciclo_id, autoclave_id
FROM ciclo_esterilizacion ANTI JOIN autoclave USING (autoclave_id)
UNION ALL
SELECT 'reading_without_cycle', lectura_id, ciclo_id
FROM lectura ANTI JOIN ciclo_esterilizacion USING (ciclo_id)
UNION ALL
SELECT 'reading_outside_cycle', lectura_id, ciclo_id FROM $judged_readings WHERE NOT inside
