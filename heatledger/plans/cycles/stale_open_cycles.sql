WITH still_open AS (
    SELECT this.ciclo_id, this.inicio, later.inicio AS next_inicio
    FROM ciclo_esterilizacion this
    ASOF LEFT JOIN ciclo_esterilizacion later
      ON later.autoclave_id = this.autoclave_id AND this.inicio < later.inicio
    WHERE this.fin IS NULL
), activity AS (
    SELECT ciclo_id, coalesce(max(fecha_hora), inicio) AS last_activity, next_inicio,
           count(*) FILTER (fecha_hora >= next_inicio) AS readings_since_next
    FROM still_open LEFT JOIN lectura USING (ciclo_id)
    GROUP BY ciclo_id, inicio, next_inicio
)
SELECT ciclo_id, last_activity, next_inicio,
       (last_activity + INTERVAL 24 HOUR < newest) IS TRUE AS silent, readings_since_next
FROM (SELECT *, (SELECT max(fecha_hora) FROM lectura) AS newest FROM activity)
WHERE silent OR next_inicio IS NOT NULL
