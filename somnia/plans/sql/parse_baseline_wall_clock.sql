-- Baseline scores on the 30 s wall-clock grid; the earlier original time wins an epoch.
WITH b AS (
    SELECT regexp_extract(file_name, 'biobank_(.*?)\.csv', 1) AS subject_id,
           strptime(substr(time, 1, 26), '%Y-%m-%d %H:%M:%S.%f') AS wall,
           sleep
    FROM baseline_scores
), e AS (
    SELECT subject_id, make_timestamp(epoch_us(wall) // 30000000 * 30000000) AS epoch_ts, wall, sleep FROM b
), r AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, epoch_ts ORDER BY wall) AS rn FROM e
)
SELECT subject_id, epoch_ts, CAST(sleep AS INTEGER) AS biobank_sleep FROM r WHERE rn = 1
