SELECT message_id, ciclo_id, autoclave_id, fecha_hora, temperatura, presion,
       CASE WHEN NOT off_pressure THEN 'ALERTA_TEMPERATURA' WHEN NOT off_heat THEN 'ALERTA_PRESION'
            ELSE 'ALERTA_MULTIPLE' END AS clasificacion
FROM $accepted_messages
WHERE alert
