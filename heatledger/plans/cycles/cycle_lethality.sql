WITH rates AS (
    SELECT ciclo_id, epoch_us(fecha_hora) AS moment, pow(10, (temperatura - 121.1) / 10) AS rate
    FROM $judged_readings
    WHERE inside
), steps AS (
    SELECT ciclo_id, (rate + lag(rate) OVER in_order) / 2
                     * ((moment - lag(moment) OVER in_order) / 60e6) AS dose
    FROM rates
    WINDOW in_order AS (PARTITION BY ciclo_id ORDER BY moment)
)
SELECT ciclo_id, count(*) AS readings, sum(dose) AS f0_minutes
FROM steps
GROUP BY ciclo_id
HAVING readings >= 2
