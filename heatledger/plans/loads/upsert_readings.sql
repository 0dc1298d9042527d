WITH held AS (
    SELECT codigo AS lote, fecha_hora, temperatura, presion
    FROM $judged_readings JOIN lote USING (lote_id)
), sent AS (
    SELECT lote_id AS lote, fecha_hora, temperatura, presion
    FROM $rounded_readings JOIN $stripped_lots USING (batch_id, lot_pos)
    WHERE length(lote_id) BETWEEN 1 AND 50 AND fecha_hora BETWEEN inicio AND fin
      AND temperatura IS NOT NULL AND presion >= 0
    QUALIFY row_number() OVER (PARTITION BY lote_id, fecha_hora
                               ORDER BY batch_id DESC, lot_pos DESC, reading_pos DESC) = 1
)
SELECT lote, fecha_hora,
       coalesce(sent.temperatura, held.temperatura) AS temperatura,
       coalesce(sent.presion, held.presion) AS presion,
       CASE WHEN held.presion IS NULL THEN 'inserted'
            WHEN sent.temperatura <> held.temperatura OR sent.presion <> held.presion THEN 'updated'
            ELSE 'kept' END AS action
FROM held FULL JOIN sent USING (lote, fecha_hora)
