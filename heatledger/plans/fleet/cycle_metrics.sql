SELECT ciclo_id, autoclave_id, date_trunc('month', inicio AT TIME ZONE 'UTC')::DATE AS mes,
       (heat::BIGINT * 0.001)::DECIMAL(20, 3) AS suma_temperatura,
       readings AS cantidad_lecturas, alerts AS cantidad_fuera_rango
FROM $judged_cycles
