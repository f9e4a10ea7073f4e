-- Lines loaded more than one day after the first line of their file, with the lateness in hours.
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, file_name, loaded_at FROM point_lines
), starts AS (
    SELECT file_name, min(loaded_at) AS file_start FROM lines GROUP BY file_name
)
SELECT line_id, l.file_name, loaded_at,
       (epoch_us(loaded_at) - epoch_us(file_start)) / 3600000000.0 AS lateness_hours
FROM lines l JOIN starts s ON l.file_name = s.file_name
WHERE (epoch_us(loaded_at) - epoch_us(file_start)) / 3600000000.0 > 24.0
