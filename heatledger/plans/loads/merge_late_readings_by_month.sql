SELECT strftime((fecha_hora AT TIME ZONE 'UTC') - INTERVAL 5 HOUR, '%Y-%m') AS mes,
       count(*) AS cantidad_lecturas,
       count(*) FILTER (held.lectura_id IS NULL) AS inserted,
       count(*) FILTER (fed.temperatura <> held.temperatura OR fed.presion <> held.presion)
           AS changed,
       sum(fed.temperatura)::DECIMAL(20, 3) AS suma_temperatura,
       sum(fed.presion)::DECIMAL(20, 3) AS suma_presion
FROM $stream_upsert_readings fed LEFT JOIN lectura held USING (ciclo_id, fecha_hora)
GROUP BY mes
