WITH keyed (table_name, id, business_key) AS (
    SELECT 'autoclave', autoclave_id, codigo FROM autoclave
    UNION ALL SELECT 'lote', lote_id, codigo FROM lote
    UNION ALL SELECT 'ciclo_esterilizacion', ciclo_id, lote_id::VARCHAR FROM ciclo_esterilizacion
    UNION ALL SELECT 'lectura', lectura_id, ciclo_id || '/' || epoch_us(fecha_hora) FROM lectura
), held AS (
    SELECT table_name, 'primary' AS key_kind, id::VARCHAR AS key_value, id FROM keyed
    UNION ALL SELECT table_name, 'unique', business_key, id FROM keyed
)
SELECT table_name, key_kind, key_value,
       count(*) AS occurrences, min(id) AS lowest_id, max(id) AS highest_id
FROM held WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
