WITH totals AS (
    SELECT ciclo_id, sum((presion * 1000)::BIGINT) AS steam,
           min(temperatura) AS coldest, max(temperatura) AS hottest,
           min(presion) AS lowest, max(presion) AS highest
    FROM lectura GROUP BY ciclo_id
)
SELECT ciclo_id, lote, estado,
       coalesce(readings, 0) AS total_lecturas, coalesce(alerts, 0) AS lecturas_con_alerta,
       ((sign(heat) * ((2 * abs(heat) + readings) // (2 * readings)))::BIGINT * 0.001)
           ::DECIMAL(7, 3) AS temperatura_promedio,
       coldest AS temperatura_minima, hottest AS temperatura_maxima,
       ((sign(steam) * ((2 * abs(steam) + readings) // (2 * readings)))::BIGINT * 0.001)
           ::DECIMAL(7, 3) AS presion_promedio,
       lowest AS presion_minima, highest AS presion_maxima,
       ((20000 * (readings - alerts) + readings) // (2 * readings) * 0.01)::DECIMAL(5, 2)
           AS porcentaje_cumplimiento
FROM $coded_cycles LEFT JOIN $judged_cycles USING (ciclo_id) LEFT JOIN totals USING (ciclo_id)
