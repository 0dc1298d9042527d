WITH points AS (
    SELECT autoclave_id,
           (temperatura - (temperatura_minima + temperatura_maxima) * 0.5)::DOUBLE AS x,
           (presion - (presion_minima + presion_maxima) * 0.5)::DOUBLE AS y
    FROM $judged_readings
), fits AS (
    SELECT autoclave_id, count(*) AS readings,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY autoclave_id
    HAVING readings >= 30 AND count(DISTINCT x) > 1
)
SELECT fits.*, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM fits JOIN points USING (autoclave_id)
GROUP BY ALL
