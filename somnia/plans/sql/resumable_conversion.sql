-- Files, readings and whole epochs of every subject with device files.
WITH f AS (
    SELECT subject_id, file_name, count(*) AS n FROM accel_samples GROUP BY subject_id, file_name
)
SELECT subject_id, count(*) AS n_files, CAST(sum(n) AS BIGINT) AS n_samples, CAST(sum(n // 3000) AS BIGINT) AS n_epochs,
       CASE WHEN sum(n // 3000) > 0 THEN 'converted' ELSE 'too short' END AS status
FROM f GROUP BY subject_id
