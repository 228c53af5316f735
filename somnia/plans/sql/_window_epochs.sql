-- uses: parse_psg_stages
-- Converted epochs (repeats once) with their floored time, lab label, set and position within the set.
WITH d AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, epoch_ts) AS copy_no FROM epoch_features
), e AS (
    SELECT subject_id, epoch_ts, make_timestamp(epoch_us(epoch_ts) // 30000000 * 30000000) AS grid_ts, x, y, z, temp
    FROM d WHERE copy_no = 1
), l AS (
    SELECT e.*, p.psg_sleep AS label,
           CASE WHEN p.psg_sleep IS NOT NULL THEN 'labelled' ELSE 'unlabelled' END AS split
    FROM e LEFT JOIN parse_psg_stages p ON p.subject_id = e.subject_id AND p.epoch_ts = e.grid_ts
)
SELECT *, row_number() OVER (PARTITION BY subject_id, split ORDER BY epoch_ts) - 1 AS pos,
       count(*) OVER (PARTITION BY subject_id, split) AS n_in_set
FROM l
