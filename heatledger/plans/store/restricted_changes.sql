WITH targets AS (
    SELECT 'autoclave' AS entity, codigo, count(ciclo_id) AS children
    FROM autoclave LEFT JOIN ciclo_esterilizacion USING (autoclave_id) GROUP BY codigo
    UNION ALL
    SELECT 'lote', codigo, count(ciclo_id)
    FROM lote LEFT JOIN ciclo_esterilizacion USING (lote_id) GROUP BY codigo
    UNION ALL
    SELECT 'ciclo_esterilizacion', codigo, count(lectura_id)
    FROM lote JOIN ciclo_esterilizacion USING (lote_id) LEFT JOIN lectura USING (ciclo_id)
    GROUP BY codigo
)
SELECT request_id,
       CASE WHEN (entity IN ('autoclave', 'lote', 'ciclo_esterilizacion')
                  AND operation IN ('delete', 'rekey')) IS NOT TRUE THEN 'bad_request'
            WHEN children IS NULL THEN 'not_found'
            WHEN children > 0 THEN 'blocked'
            ELSE 'allowed' END AS outcome,
       if(outcome = 'bad_request', NULL, children) AS dependents
FROM change_requests LEFT JOIN targets USING (entity, codigo)
