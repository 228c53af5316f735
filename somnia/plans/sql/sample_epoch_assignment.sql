-- uses: _kept_samples
-- Which readings form each 3000-reading epoch: time range, count, files and NaN readings.
SELECT subject_id, CAST(pos // 3000 AS BIGINT) AS epoch_id, min(time) AS first_ts, max(time) AS last_ts,
       count(*) AS n_samples, count(DISTINCT file_name) AS n_files, count(*) FILTER (WHERE has_nan) AS n_nan
FROM _kept_samples GROUP BY subject_id, pos // 3000
