WITH lots AS (
    SELECT batch_id, lot_pos, lote_id AS lote FROM $stripped_lots WHERE lote_id <> ''
), instants AS (
    SELECT lote, count(*) AS readings, count(DISTINCT (temperatura, presion)) AS variants
    FROM batch_readings JOIN lots USING (batch_id, lot_pos)
    WHERE fecha_hora IS NOT NULL
    GROUP BY lote, fecha_hora
), codes AS (
    SELECT lote, count(*) AS occurrences, count(DISTINCT batch_id) AS batches
    FROM lots GROUP BY lote
)
SELECT lote, occurrences, batches,
       count(*) FILTER (readings > 1) AS repeated_instants,
       coalesce(sum(readings - 1), 0)::BIGINT AS surplus_readings,
       count(*) FILTER (variants > 1) AS conflicting_instants
FROM codes LEFT JOIN instants USING (lote)
GROUP BY lote, occurrences, batches
HAVING occurrences > 1 OR repeated_instants > 0
