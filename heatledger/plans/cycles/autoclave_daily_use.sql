WITH days AS (
    SELECT autoclave_id, inicio AT TIME ZONE 'UTC' AS began, fin AT TIME ZONE 'UTC' AS ended,
           unnest(range(date_trunc('day', began), ended, INTERVAL 1 DAY)) AS midnight
    FROM ciclo_esterilizacion
    WHERE fin > inicio
), changes AS (
    SELECT autoclave_id, midnight, unnest([1, -1]) AS step,
           epoch_us(unnest([greatest(began, midnight), least(ended, midnight + INTERVAL 1 DAY)]))
               AS moment
    FROM days
), loads AS (
    SELECT *, sum(step) OVER in_order AS running, lead(moment) OVER in_order - moment AS lasting
    FROM changes
    WINDOW in_order AS (PARTITION BY autoclave_id, midnight ORDER BY moment)
)
SELECT autoclave_id, midnight::DATE AS day,
       (sum(lasting) FILTER (running > 0))::BIGINT AS busy_us, count(*) FILTER (step = 1) AS cycles
FROM loads
GROUP BY ALL
