-- Hours between the last Lights Off and the last Lights On line of each marker file.
WITH m AS (
    SELECT regexp_extract(file_name, 'LAB_(.*?)_markers\.txt', 1) AS subject_id, line_no, line,
           strptime(trim(split_part(line, ',', 1)), '%d.%m.%Y %H:%M:%S') AS ts
    FROM light_marker_lines
), off_m AS (
    SELECT subject_id, ts AS lights_off, row_number() OVER (PARTITION BY subject_id ORDER BY line_no DESC) AS rn
    FROM m WHERE contains(line, 'Lights Off')
), on_m AS (
    SELECT subject_id, ts AS lights_on, row_number() OVER (PARTITION BY subject_id ORDER BY line_no DESC) AS rn
    FROM m WHERE contains(line, 'Lights On')
), s AS (SELECT DISTINCT subject_id FROM m)
SELECT s.subject_id, lights_off, lights_on,
       CAST(date_diff('second', lights_off, lights_on) AS DOUBLE) / 3600.0 AS hours
FROM s
LEFT JOIN (SELECT * FROM off_m WHERE rn = 1) o USING (subject_id)
LEFT JOIN (SELECT * FROM on_m WHERE rn = 1) n USING (subject_id)
