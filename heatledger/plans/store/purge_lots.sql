SELECT codigo AS lote, request_id, ciclo_id, count(lectura_id) AS readings_removed
FROM (SELECT codigo, min(request_id) AS request_id FROM change_requests
      WHERE entity = 'lote' AND operation = 'delete' GROUP BY codigo)
JOIN lote USING (codigo)
LEFT JOIN ciclo_esterilizacion USING (lote_id)
LEFT JOIN lectura USING (ciclo_id)
GROUP BY ALL
