WITH cycles AS (
    SELECT producto AS product, strftime(inicio AT TIME ZONE 'UTC', '%Y-%m') AS started, estado,
           unnest(['product_month', 'product', 'month', 'total']) AS level
    FROM $judged_cycles JOIN lote USING (lote_id)
)
SELECT level,
       if(level LIKE 'product%', product, '*') AS producto,
       if(level LIKE '%month', started, '*') AS mes,
       count(*) AS total_lotes,
       count(*) FILTER (estado = 'APROBADO') AS lotes_aprobados,
       count(*) FILTER (estado = 'OBSERVADO') AS lotes_observados,
       count(*) FILTER (estado = 'RECHAZADO') AS lotes_rechazados
FROM cycles
GROUP BY ALL
