WITH checks AS (
    SELECT ciclo_id, codigo AS lote, judged.readings, coalesce(f0_minutes, 0) AS dose,
           unnest(['low_heat_dose', 'logger_gap', 'stuck_probe']) AS reason,
           unnest([dose < 3, long_gaps > 0, longest_flat_run >= 6]) AS applies
    FROM $judged_cycles judged
    JOIN lote USING (lote_id)
    LEFT JOIN $cycle_lethality USING (ciclo_id)
    LEFT JOIN $sensor_health USING (ciclo_id)
    WHERE estado = 'APROBADO' AND fin IS NOT NULL
)
SELECT ciclo_id, lote, reason, readings, dose AS f0_minutes FROM checks WHERE applies
