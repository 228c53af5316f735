-- Actigraphy minutes: sleep = 1 - sleep_wake (0/1 only), interval status coded, repeats once.
SELECT DISTINCT
    regexp_extract(file_name, 'mesa-sleep-(.*?)_Date_time\.csv', 1) AS subject_id,
    date_time AS minute_ts,
    CAST(CASE WHEN sleep_wake IN (0, 1) THEN 1 - sleep_wake END AS INTEGER) AS aws_sleep,
    CAST(CASE interval_status WHEN 'ACTIVE' THEN 0 WHEN 'REST' THEN 0 WHEN 'REST-S' THEN 1 END AS INTEGER)
        AS aws_interval_status
FROM aws_minute_labels
