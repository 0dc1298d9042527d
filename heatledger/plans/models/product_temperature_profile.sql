SELECT producto,
       least(10 * (epoch_us(fecha_hora) - epoch_us(inicio)) // (epoch_us(fin) - epoch_us(inicio)),
             9)::INTEGER AS tenth,
       count(*) AS readings, count(*) FILTER (alert) AS alerts,
       avg(temperatura) AS mean_temperature, median(temperatura::DOUBLE) AS median_temperature
FROM $judged_readings JOIN lote USING (lote_id)
WHERE inside AND fin > inicio
GROUP BY ALL
