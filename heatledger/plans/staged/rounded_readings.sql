-- Staged readings with their values as the store holds them; null where they don't fit.
SELECT batch_id, lot_pos, reading_pos, fecha_hora,
       try_cast(COLUMNS(['temperatura', 'presion'])::VARCHAR AS DECIMAL(7, 3))
FROM batch_readings
