WITH fed AS $stream_upsert_readings, lectura AS (SELECT * FROM fed)
SELECT * EXCLUDE (row_pos) FROM $monthly_autoclave_metrics
