-- Staged lots with outer white space removed from their texts.
SELECT * EXCLUDE (lote_id, producto, autoclave),
       regexp_replace(
           COLUMNS(['lote_id', 'producto', 'autoclave']),
           '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g')
FROM batch_lots
