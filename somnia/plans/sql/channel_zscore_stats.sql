-- Per subject and channel: non-missing count, mean and sample deviation (NaN and NULL skipped).
WITH u AS (
    SELECT subject_id, 'x' AS channel, x AS v FROM accel_samples
    UNION ALL SELECT subject_id, 'y', y FROM accel_samples
    UNION ALL SELECT subject_id, 'z', z FROM accel_samples
    UNION ALL SELECT subject_id, 'temperature', temperature FROM accel_samples
), c AS (SELECT subject_id, channel, CASE WHEN NOT isnan(v) THEN v END AS v FROM u)
SELECT subject_id, channel, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM c GROUP BY ALL
