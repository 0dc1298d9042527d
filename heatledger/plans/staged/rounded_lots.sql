-- Stripped lots with their limits as the store holds them; null where they don't fit.
SELECT batch_id, lot_pos, lote_id, producto, autoclave, inicio, fin,
       try_cast(COLUMNS('_m(in|ax)ima')::VARCHAR AS DECIMAL(7, 3))
FROM $stripped_lots
