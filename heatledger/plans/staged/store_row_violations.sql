WITH texts AS (
    SELECT batch_id, lot_pos,
           unnest(['lote_id', 'producto', 'autoclave', 'inicio']) AS field,
           unnest([lote_id, producto, autoclave, inicio::VARCHAR]) AS content,
           unnest([50, NULL, 30, NULL]) AS room
    FROM $stripped_lots
), numbers AS (
    SELECT batch_id, lot_pos, -1::BIGINT AS reading_pos,
           unnest(['temperatura_minima', 'temperatura_maxima', 'presion_minima',
                   'presion_maxima']) AS field,
           unnest([temperatura_minima, temperatura_maxima, presion_minima, presion_maxima]) AS sent,
           unnest([NULL, temperatura_minima, NULL, presion_minima]) AS minimum
    FROM batch_lots
    UNION ALL
    SELECT batch_id, lot_pos, reading_pos,
           unnest(['temperatura', 'presion']), unnest([temperatura, presion]), NULL
    FROM batch_readings
), checks AS (
    SELECT batch_id, lot_pos, reading_pos, field,
           CASE WHEN sent IS NULL THEN 'required'
                WHEN held IS NULL THEN 'out_of_range'
                WHEN field IN ('presion', 'presion_minima') AND held < 0 THEN 'negative'
                WHEN held < try_cast(minimum::VARCHAR AS DECIMAL(7, 3)) THEN 'wrong_order'
           END AS rule
    FROM (SELECT *, try_cast(sent::VARCHAR AS DECIMAL(7, 3)) AS held FROM numbers)
    UNION ALL
    SELECT batch_id, lot_pos, -1, field,
           CASE WHEN coalesce(content, '') = '' THEN 'required'
                WHEN length(content) > room THEN 'too_long' END
    FROM texts
    UNION ALL
    SELECT batch_id, lot_pos, -1, 'fin', 'wrong_order' FROM batch_lots WHERE fin <= inicio
    UNION ALL
    SELECT batch_id, lot_pos, reading_pos, 'fecha_hora', 'required'
    FROM batch_readings WHERE fecha_hora IS NULL
)
SELECT * FROM checks WHERE rule IS NOT NULL
