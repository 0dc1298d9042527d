SELECT ciclo_id, count(*) AS estimated_readings, (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM lectura
GROUP BY ciclo_id
QUALIFY estimated_readings * 1000 >= total_readings
