SELECT a.ciclo_id AS ciclo_a, b.ciclo_id AS ciclo_b, autoclave_id,
       greatest(a.inicio, b.inicio) AS overlap_start, least(a.fin, b.fin) AS overlap_end
FROM ciclo_esterilizacion a JOIN ciclo_esterilizacion b USING (autoclave_id)
WHERE a.ciclo_id < b.ciclo_id AND a.fin > a.inicio AND b.fin > b.inicio
  AND overlap_start < overlap_end
