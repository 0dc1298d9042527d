SELECT lectura_id, ciclo_id, fecha_hora, temperatura, presion,
       rank() OVER (ORDER BY fecha_hora) AS time_rank
FROM $judged_readings JOIN autoclave USING (autoclave_id)
WHERE codigo = 'RT-000001'
  AND fecha_hora >= TIMESTAMPTZ '2026-07-01 00:00:00-05'
  AND fecha_hora < TIMESTAMPTZ '2026-08-01 00:00:00-05'
