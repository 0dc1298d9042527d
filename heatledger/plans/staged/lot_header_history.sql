WITH headers AS (
    SELECT lote_id AS lote, batch_id, lot_pos,
           struct_pack(producto, autoclave, inicio, fin, temperatura_minima, temperatura_maxima,
                       presion_minima, presion_maxima) AS fields
    FROM $stripped_lots
    WHERE lote_id <> ''
), changes AS (
    SELECT *, fields IS DISTINCT FROM lag(fields) OVER in_order AS changed
    FROM headers
    WINDOW in_order AS (PARTITION BY lote ORDER BY batch_id, lot_pos)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER in_order AS version
    FROM changes
    WINDOW in_order AS (PARTITION BY lote ORDER BY batch_id, lot_pos)
), runs AS (
    SELECT lote, version, any_value(fields) AS fields, min(batch_id) AS from_batch,
           count(*) AS deliveries
    FROM numbered GROUP BY lote, version
)
SELECT lote, version, fields.*, from_batch,
       lead(from_batch) OVER (PARTITION BY lote ORDER BY version) AS to_batch, deliveries
FROM runs
