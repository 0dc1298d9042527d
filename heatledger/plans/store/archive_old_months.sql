SELECT strftime((fecha_hora AT TIME ZONE 'UTC') - INTERVAL 5 HOUR, '%Y-%m') AS mes, ciclo_id,
       if(fecha_hora < TIMESTAMPTZ '2026-02-01 00:00:00-05', 'archive', 'live') AS tier,
       count(*) AS cantidad_lecturas,
       sum(temperatura)::DECIMAL(20, 3) AS suma_temperatura,
       sum(presion)::DECIMAL(20, 3) AS suma_presion
FROM lectura
GROUP BY ALL
