SELECT codigo, autoclave_id AS stored_id, 'kept' AS action FROM autoclave
UNION
SELECT autoclave, NULL, 'inserted'
FROM $stripped_lots
WHERE length(autoclave) BETWEEN 1 AND 30 AND autoclave NOT IN (SELECT codigo FROM autoclave)
