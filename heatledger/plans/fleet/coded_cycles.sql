-- Every cycle with the codes of its lot and machine, where those are known.
SELECT ciclo_id, l.codigo AS lote, producto, a.codigo AS autoclave, inicio, fin,
       temperatura_minima, temperatura_maxima, presion_minima, presion_maxima
FROM ciclo_esterilizacion
LEFT JOIN lote l USING (lote_id)
LEFT JOIN autoclave a USING (autoclave_id)
