WITH gaps AS (
    SELECT *, epoch_us(fecha_hora) - epoch_us(lag(fecha_hora) OVER in_order) AS gap
    FROM $stream_alerts
    WINDOW in_order AS (PARTITION BY autoclave_id ORDER BY fecha_hora)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER in_order AS incident
    FROM gaps
    WINDOW in_order AS (PARTITION BY autoclave_id ORDER BY fecha_hora)
)
SELECT autoclave_id, min(fecha_hora) AS first_alert, max(fecha_hora) AS last_alert,
       count(*) AS alerts, count(DISTINCT ciclo_id) AS cycles
FROM numbered
GROUP BY autoclave_id, incident
