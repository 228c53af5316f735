-- One 0/1 lab label per subject and epoch; unscorable stages dropped; larger line_no wins.
WITH l AS (
    SELECT regexp_extract(file_name, 'LAB_(.*?)_PSG', 1) AS subject_id,
           line_no,
           strptime(trim(split_part(line, ',', 1)), '%d.%m.%Y %H:%M:%S') AS epoch_ts,
           regexp_replace(substr(line, strpos(line, ';') + 1), '^\s+|\s+$', '', 'g') AS stage
    FROM psg_stage_lines
    WHERE line_no > 1
), r AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, epoch_ts ORDER BY line_no DESC) AS rn
    FROM l WHERE stage IN ('Wake', 'N1', 'N2', 'N3', 'REM')
)
SELECT subject_id, epoch_ts, CAST(CASE WHEN stage = 'Wake' THEN 0 ELSE 1 END AS INTEGER) AS psg_sleep
FROM r WHERE rn = 1
