WITH RECURSIVE lots AS (
    SELECT batch_id, min(batch_id) OVER (PARTITION BY lote_id) AS first_batch
    FROM $stripped_lots
    WHERE lote_id <> ''
), links AS (
    SELECT batch_id, first_batch AS other FROM lots UNION SELECT first_batch, batch_id FROM lots
), reached (batch_id, origin) AS (
    SELECT DISTINCT batch_id, batch_id FROM batch_lots
    UNION
    SELECT other, origin FROM reached JOIN links USING (batch_id) WHERE origin < other
)
SELECT batch_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY batch_id) AS replay_pos
FROM (SELECT batch_id, min(origin) AS group_id FROM reached GROUP BY batch_id)
