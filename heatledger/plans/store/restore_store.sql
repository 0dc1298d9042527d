WITH machines AS (
    SELECT * FROM autoclave WHERE length(codigo) <= 30 AND replace(codigo, ' ', '') <> ''
), lots AS (
    SELECT * FROM lote
    WHERE length(codigo) <= 50 AND replace(codigo, ' ', '') <> ''
      AND replace(producto, ' ', '') <> ''
), cycles AS (
    SELECT * FROM ciclo_esterilizacion
    SEMI JOIN lots USING (lote_id)
    SEMI JOIN machines USING (autoclave_id)
    WHERE (fin > inicio) IS NOT FALSE AND temperatura_minima <= temperatura_maxima
      AND presion_minima BETWEEN 0 AND presion_maxima
), readings AS (
    SELECT * FROM $judged_readings SEMI JOIN cycles USING (ciclo_id) WHERE inside AND presion >= 0
), counts (table_name, rows_in, rows_kept) AS (
    SELECT 'autoclave', count(*), (SELECT count(*) FROM machines) FROM autoclave
    UNION ALL
    SELECT 'lote', count(*), (SELECT count(*) FROM lots) FROM lote
    UNION ALL
    SELECT 'ciclo_esterilizacion', count(*), (SELECT count(*) FROM cycles) FROM ciclo_esterilizacion
    UNION ALL
    SELECT 'lectura', count(*), (SELECT count(*) FROM readings) FROM lectura
)
SELECT *, rows_in - rows_kept AS rows_quarantined FROM counts
