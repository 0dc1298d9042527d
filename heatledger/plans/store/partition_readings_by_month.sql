SELECT strftime((fecha_hora AT TIME ZONE 'UTC') - INTERVAL 5 HOUR, '%Y-%m') AS mes,
       count(*) AS cantidad_lecturas, count(DISTINCT ciclo_id) AS cycles,
       min(fecha_hora) AS first_reading, max(fecha_hora) AS last_reading,
       sum(temperatura)::DECIMAL(20, 3) AS suma_temperatura,
       sum(presion)::DECIMAL(20, 3) AS suma_presion
FROM lectura
GROUP BY mes
