WITH lots AS (
    SELECT sent.batch_id, sent.lot_pos, held.ciclo_id,
           sent.producto = held.producto AND sent.autoclave = held.autoclave
               AND sent.inicio = held.inicio AND sent.fin = held.fin
               AND sent.temperatura_minima = held.temperatura_minima
               AND sent.temperatura_maxima = held.temperatura_maxima
               AND sent.presion_minima = held.presion_minima
               AND sent.presion_maxima = held.presion_maxima AS same
    FROM $rounded_lots sent LEFT JOIN $coded_cycles held ON held.lote = sent.lote_id
    WHERE sent.batch_id IN $valid_batches
), compared AS (
    SELECT batch_id, true AS is_lot, ciclo_id IS NULL AS is_new, same FROM lots
    UNION ALL
    SELECT batch_id, false, held.lectura_id IS NULL,
           sent.temperatura = held.temperatura AND sent.presion = held.presion
    FROM $rounded_readings sent
    JOIN lots USING (batch_id, lot_pos)
    LEFT JOIN lectura held USING (ciclo_id, fecha_hora)
)
SELECT batch_id,
       count(*) FILTER (is_lot AND is_new) AS lots_new,
       count(*) FILTER (is_lot AND NOT is_new AND same IS NOT TRUE) AS lots_changed,
       count(*) FILTER (is_lot AND same) AS lots_same,
       count(*) FILTER (NOT is_lot AND is_new) AS readings_new,
       count(*) FILTER (NOT is_lot AND NOT is_new AND same IS NOT TRUE) AS readings_changed,
       count(*) FILTER (NOT is_lot AND same) AS readings_same
FROM compared
GROUP BY batch_id
