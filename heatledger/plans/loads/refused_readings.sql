SELECT DISTINCT message_id, ciclo_id, fecha_hora,
       CASE WHEN ciclo_id IS NULL OR fecha_hora IS NULL OR temperatura IS NULL OR presion IS NULL
                THEN 'incomplete'
            WHEN lote_id IS NULL THEN 'unknown_cycle'
            WHEN fecha_hora < inicio THEN 'before_start'
            WHEN fecha_hora > fin THEN 'after_end'
            WHEN presion < 0 THEN 'negative_pressure' END AS reason
FROM reading_feed LEFT JOIN ciclo_esterilizacion USING (ciclo_id)
WHERE reason IS NOT NULL
