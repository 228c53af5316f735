-- Per scorer: rows, keys, keys held by more than one row and the extra rows, on the timeline's join keys.
WITH k AS (
    SELECT 'model' AS source, subject_id, epoch_ts AS t FROM model_predictions
    UNION ALL
    SELECT 'biobank', regexp_extract(file_name, 'biobank_(.*?)\.csv', 1),
           make_timestamp(epoch_us(strptime(substr(time, 1, 26), '%Y-%m-%d %H:%M:%S.%f')) // 30000000 * 30000000)
    FROM baseline_scores
    UNION ALL
    SELECT 'psg', regexp_extract(file_name, 'LAB_(.*?)_PSG', 1), strptime(trim(split_part(line, ',', 1)), '%d.%m.%Y %H:%M:%S')
    FROM psg_stage_lines WHERE line_no > 1
    UNION ALL
    SELECT 'aws', regexp_extract(file_name, 'mesa-sleep-(.*?)_Date_time\.csv', 1), date_time FROM aws_minute_labels
), c AS (
    SELECT source, subject_id, t, count(*) AS n FROM k GROUP BY source, subject_id, t
)
SELECT source, sum(n) AS n_rows, count(*) AS n_keys, count(*) FILTER (WHERE n > 1) AS n_duplicated_keys,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS n_extra_rows
FROM c GROUP BY source
