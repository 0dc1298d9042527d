SELECT lectura_id, lote, producto, autoclave, fecha_hora, temperatura, presion,
       alert AS tiene_alerta, deviation AS desviacion_temperatura
FROM $judged_readings JOIN $coded_cycles USING (ciclo_id)
WHERE lote IS NOT NULL AND autoclave IS NOT NULL
