-- Each feed message that the store takes, once, judged against its cycle's limits.
SELECT DISTINCT *,
       temperatura < temperatura_minima OR temperatura > temperatura_maxima AS off_heat,
       presion < presion_minima OR presion > presion_maxima AS off_pressure,
       off_heat OR off_pressure AS alert
FROM reading_feed JOIN ciclo_esterilizacion USING (ciclo_id)
WHERE temperatura IS NOT NULL AND presion >= 0
  AND fecha_hora BETWEEN inicio AND coalesce(fin, fecha_hora)
