SELECT ciclo_id, request_id, final_fin AS fin,
       coalesce(readings, 0) AS total_lecturas, coalesce(alerts, 0) AS lecturas_con_alerta, estado
FROM $close_cycles LEFT JOIN $judged_cycles USING (ciclo_id)
WHERE outcome = 'closed'
