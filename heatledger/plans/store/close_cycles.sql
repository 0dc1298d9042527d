WITH alone AS (
    SELECT request_id, r.ciclo_id, r.fin, c.inicio, c.fin AS stored_fin,
           CASE WHEN c.ciclo_id IS NULL THEN 'unknown_cycle'
                WHEN c.fin IS NOT NULL THEN 'already_closed'
                WHEN (r.fin > c.inicio) IS NOT TRUE THEN 'invalid_end'
                WHEN earliest < c.inicio OR latest > r.fin THEN 'readings_outside'
                ELSE 'closed' END AS own_outcome
    FROM close_requests r
    LEFT JOIN ciclo_esterilizacion c ON c.ciclo_id = r.ciclo_id
    LEFT JOIN (SELECT ciclo_id, min(fecha_hora) AS earliest, max(fecha_hora) AS latest
               FROM lectura GROUP BY ciclo_id) held ON held.ciclo_id = r.ciclo_id
)
SELECT request_id, ciclo_id,
       if(request_id > min(request_id) FILTER (own_outcome = 'closed') OVER same_cycle,
          'already_closed', own_outcome) AS outcome,
       inicio,
       coalesce(stored_fin,
                arg_min(fin, request_id) FILTER (own_outcome = 'closed') OVER same_cycle)
           AS final_fin
FROM alone
WINDOW same_cycle AS (PARTITION BY ciclo_id)
