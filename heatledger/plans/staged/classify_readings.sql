WITH compared AS (
    SELECT batch_id, lot_pos, reading_pos,
           isfinite(temperatura) AND isfinite(temperatura_minima) AND isfinite(temperatura_maxima)
               AND isfinite(presion) AND isfinite(presion_minima) AND isfinite(presion_maxima)
               AS usable,
           temperatura BETWEEN temperatura_minima AND temperatura_maxima AS heat_ok,
           presion BETWEEN presion_minima AND presion_maxima AS pressure_ok
    FROM batch_readings JOIN batch_lots USING (batch_id, lot_pos)
)
SELECT batch_id, lot_pos, reading_pos,
       CASE WHEN usable IS NOT TRUE THEN NULL
            WHEN heat_ok AND pressure_ok THEN 'NORMAL'
            WHEN pressure_ok THEN 'ALERTA_TEMPERATURA'
            WHEN heat_ok THEN 'ALERTA_PRESION'
            ELSE 'ALERTA_MULTIPLE' END AS clasificacion
FROM compared
