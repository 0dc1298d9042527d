WITH strays AS (
    SELECT DISTINCT message_id, ciclo_id, autoclave_id, fecha_hora
    FROM reading_feed JOIN ciclo_esterilizacion USING (ciclo_id)
    WHERE fecha_hora < inicio OR fecha_hora > fin
)
SELECT message_id, strays.ciclo_id, count(other.ciclo_id) AS candidates,
       arg_max(other.ciclo_id, (other.inicio, other.ciclo_id)) AS proposed_ciclo_id
FROM strays
LEFT JOIN ciclo_esterilizacion other
  ON other.autoclave_id = strays.autoclave_id AND fecha_hora BETWEEN other.inicio AND other.fin
GROUP BY ALL
