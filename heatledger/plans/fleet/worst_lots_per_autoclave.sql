SELECT autoclave, (row_number() OVER (PARTITION BY autoclave ORDER BY row_pos))::INTEGER AS place,
       lote, cantidad_alertas, mayor_desviacion_temperatura
FROM $alerted_lots
QUALIFY place <= 5
