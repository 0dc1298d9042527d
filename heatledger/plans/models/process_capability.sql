SELECT autoclave_id, temperatura_minima, temperatura_maxima, count(*) AS readings,
       avg(temperatura) AS mean_temperature, stddev_samp(temperatura) AS stddev_temperature,
       CASE WHEN min(temperatura) < max(temperatura) THEN
           least(temperatura_maxima - mean_temperature, mean_temperature - temperatura_minima)
           / (3 * stddev_temperature) END AS cpk
FROM $judged_readings
GROUP BY autoclave_id, temperatura_minima, temperatura_maxima
HAVING readings >= 30
