WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY autoclave_id ORDER BY inicio, ciclo_id) AS turn
    FROM $judged_cycles
), streaks AS (
    SELECT *, turn - max(if(estado = 'APROBADO', turn, 0))
                  OVER (PARTITION BY autoclave_id ORDER BY turn) AS streak
    FROM numbered
)
SELECT codigo, count(turn) AS cycles,
       arg_max(ciclo_id, turn) AS last_ciclo_id, arg_max(estado, turn) AS last_estado,
       coalesce(arg_max(streak, turn), 0) AS current_streak,
       coalesce(max(streak), 0) AS longest_streak
FROM autoclave LEFT JOIN streaks USING (autoclave_id)
GROUP BY codigo
