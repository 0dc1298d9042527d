WITH held AS (
    SELECT * EXCLUDE (ciclo_id, producto) FROM $coded_cycles WHERE lote IS NOT NULL
), sent AS (
    SELECT lote_id AS lote, autoclave, inicio, fin,
           temperatura_minima, temperatura_maxima, presion_minima, presion_maxima
    FROM $rounded_lots ANTI JOIN $interval_conflicts USING (batch_id, lot_pos)
    WHERE length(lote_id) BETWEEN 1 AND 50 AND length(autoclave) BETWEEN 1 AND 30
      AND fin > inicio AND temperatura_minima <= temperatura_maxima
      AND presion_minima BETWEEN 0 AND presion_maxima
    QUALIFY row_number() OVER (PARTITION BY lote_id ORDER BY batch_id DESC, lot_pos DESC) = 1
)
SELECT *, if(lote IN (SELECT lote FROM held), 'replaced', 'inserted') AS action FROM sent
UNION ALL
SELECT *, 'kept' FROM held ANTI JOIN sent USING (lote)
