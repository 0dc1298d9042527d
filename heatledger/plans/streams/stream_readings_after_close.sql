SELECT request_id, ciclo_id, count(DISTINCT message_id) AS messages,
       min(fecha_hora) AS first_reading, max(fecha_hora) AS last_reading
FROM close_requests JOIN reading_feed USING (ciclo_id)
WHERE epoch_us(fecha_hora) - epoch_us(fin) BETWEEN 1 AND 3600000000
GROUP BY ALL
