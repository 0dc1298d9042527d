WITH sent AS (
    SELECT lote_id AS codigo, arg_max(producto, (batch_id, lot_pos)) AS product
    FROM $stripped_lots
    WHERE length(lote_id) BETWEEN 1 AND 50 AND producto <> ''
    GROUP BY lote_id
)
SELECT codigo, coalesce(product, lote.producto) AS producto, lote_id AS stored_id,
       CASE WHEN lote_id IS NULL THEN 'inserted' WHEN product <> lote.producto THEN 'updated'
            ELSE 'kept' END AS action
FROM lote FULL JOIN sent USING (codigo)
