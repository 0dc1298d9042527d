-- Stored readings with their cycle, judged against its limits and its interval.
SELECT *,
       temperatura < temperatura_minima AS cold,
       temperatura > temperatura_maxima AS hot,
       presion < presion_minima OR presion > presion_maxima AS off_pressure,
       cold OR hot OR off_pressure AS alert,
       greatest(temperatura - temperatura_maxima, temperatura_minima - temperatura, 0)
           ::DECIMAL(8, 3) AS deviation,
       fecha_hora >= inicio AND (fin IS NULL OR fecha_hora <= fin) AS inside
FROM lectura JOIN ciclo_esterilizacion USING (ciclo_id)
