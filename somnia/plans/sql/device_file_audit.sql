-- Each device file's repeated, missing and shared readings, longest gap and share of the readings due at 100 Hz.
-- NaN is found through the value's text, as Parquet statistics leave it out.
WITH r AS (
    SELECT subject_id, file_name, time, count(*) AS n,
           bool_or(CAST(x AS VARCHAR) ILIKE '%nan' OR CAST(y AS VARCHAR) ILIKE '%nan' OR CAST(z AS VARCHAR) ILIKE '%nan') AS missing
    FROM accel_samples GROUP BY ALL
), g AS (
    SELECT *, count(*) OVER (PARTITION BY subject_id, time) > 1 AS shared,
           epoch_us(time) - lag(epoch_us(time)) OVER (PARTITION BY subject_id, file_name ORDER BY time) AS gap
    FROM r
)
SELECT subject_id, file_name, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n) - count(*) AS BIGINT) AS n_repeated,
       count(*) FILTER (WHERE missing) AS n_missing, count(*) FILTER (WHERE shared) AS n_shared,
       min(time) AS first_time, max(time) AS last_time, coalesce(max(gap), 0) / 1e6 AS longest_gap_seconds,
       100.0 * count(*) / (100 * (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 + 1) AS coverage_pct
FROM g GROUP BY subject_id, file_name
