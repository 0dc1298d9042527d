WITH fed AS $stream_upsert_readings, lectura AS (SELECT * FROM fed)
SELECT ciclo_id, readings AS total_lecturas, alerts AS lecturas_con_alerta, estado,
       max(fecha_hora) AS last_reading
FROM $judged_cycles JOIN fed USING (ciclo_id)
GROUP BY ALL
HAVING count(message_id) > 0
