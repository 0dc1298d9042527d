WITH sent AS (
    SELECT *, epoch_us(sent_at) - epoch_us(fecha_hora) AS delay, count(*) AS copies
    FROM reading_feed
    GROUP BY ALL
)
SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS day,
       count(*) AS messages, sum(copies - 1)::BIGINT AS redeliveries,
       count(*) FILTER (ciclo_id IS NULL OR fecha_hora IS NULL OR temperatura IS NULL
                        OR presion IS NULL) AS incomplete,
       count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay > 3600000000) AS late,
       max(delay) AS max_delay_us
FROM sent
GROUP BY ALL
