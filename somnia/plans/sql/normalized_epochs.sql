-- Converted epochs, repeats once, on the 30 s grid; the earlier original time wins a grid slot.
WITH d AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, epoch_ts) AS copy_no FROM epoch_features
), f AS (
    SELECT *, make_timestamp(epoch_us(epoch_ts) // 30000000 * 30000000) AS grid_ts FROM d WHERE copy_no = 1
), r AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, grid_ts ORDER BY epoch_ts) AS rn FROM f
)
SELECT subject_id, grid_ts AS epoch_ts, epoch_ts AS raw_epoch_ts, x, y, z, temp FROM r WHERE rn = 1
