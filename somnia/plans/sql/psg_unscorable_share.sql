-- Per subject: lab stage data lines, unscorable (A / Artefact) lines and their percentage.
WITH l AS (
    SELECT regexp_extract(file_name, 'LAB_(.*?)_PSG', 1) AS subject_id,
           regexp_replace(substr(line, strpos(line, ';') + 1), '^\s+|\s+$', '', 'g') AS stage
    FROM psg_stage_lines WHERE line_no > 1
)
SELECT subject_id, count(*) AS n_psg_lines, count(*) FILTER (WHERE stage IN ('A', 'Artefact')) AS n_unscorable,
       100.0 * count(*) FILTER (WHERE stage IN ('A', 'Artefact')) / count(*) AS artefact_pct
FROM l GROUP BY subject_id
