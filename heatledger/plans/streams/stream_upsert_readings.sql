SELECT ciclo_id, fecha_hora, temperatura, presion, message_id
FROM (SELECT * FROM lectura UNION ALL BY NAME SELECT * FROM $accepted_messages)
QUALIFY row_number() OVER (PARTITION BY ciclo_id, fecha_hora
                           ORDER BY message_id DESC NULLS LAST) = 1
