WITH fields AS (
    SELECT batch_id, 'lotes.' || lot_pos AS parent,
           unnest(['lote_id', 'producto', 'autoclave', 'inicio', 'fin', 'temperatura_minima',
                   'temperatura_maxima', 'presion_minima', 'presion_maxima']) AS field,
           unnest([lote_id, producto, autoclave, inicio::VARCHAR, fin::VARCHAR,
                   temperatura_minima::VARCHAR, temperatura_maxima::VARCHAR,
                   presion_minima::VARCHAR, presion_maxima::VARCHAR]) AS content
    FROM $stripped_lots
    UNION ALL
    SELECT batch_id, 'lotes.' || lot_pos || '.lecturas.' || reading_pos,
           unnest(['fecha_hora', 'temperatura', 'presion']),
           unnest([fecha_hora::VARCHAR, temperatura::VARCHAR, presion::VARCHAR])
    FROM batch_readings
)
SELECT batch_id, parent || '.' || field AS path,
       CASE WHEN content IS NULL THEN 'null_value'
            WHEN content = '' THEN 'blank'
            WHEN regexp_matches(field, 'temperatura|presion')
                 AND NOT isfinite(try_cast(content AS DOUBLE)) THEN 'not_finite' END AS rule
FROM fields
WHERE rule IS NOT NULL
UNION ALL
SELECT batch_id, 'lotes.' || lot_pos || '.lecturas', 'no_readings'
FROM batch_lots ANTI JOIN batch_readings USING (batch_id, lot_pos)
UNION ALL
SELECT DISTINCT batch_id, 'lotes.' || lot_pos, 'no_lot'
FROM batch_readings ANTI JOIN batch_lots USING (batch_id, lot_pos)
