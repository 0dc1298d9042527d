WITH checks AS (
    SELECT batch_id, lot_pos, -1::BIGINT AS reading_pos,
           unnest(['cycle_interval', 'temperature_limits', 'pressure_limits',
                   'negative_limit']) AS rule,
           unnest([fin <= inicio,
                   isfinite(temperatura_minima) AND isfinite(temperatura_maxima)
                       AND temperatura_minima > temperatura_maxima,
                   isfinite(presion_minima) AND isfinite(presion_maxima)
                       AND presion_minima > presion_maxima,
                   (isfinite(presion_minima) AND presion_minima < 0)
                       OR (isfinite(presion_maxima) AND presion_maxima < 0)]) AS broken
    FROM batch_lots
    UNION ALL
    SELECT batch_id, lot_pos, reading_pos,
           unnest(['negative_pressure', 'outside_cycle']),
           unnest([isfinite(presion) AND presion < 0, fecha_hora < inicio OR fecha_hora > fin])
    FROM batch_readings JOIN batch_lots USING (batch_id, lot_pos)
)
SELECT batch_id, lot_pos, reading_pos, rule FROM checks WHERE broken
