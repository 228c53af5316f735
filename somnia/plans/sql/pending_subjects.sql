-- Subjects with raw readings but no converted epochs.
SELECT subject_id, count(DISTINCT file_name) AS n_files, count(*) AS n_samples
FROM accel_samples
WHERE subject_id NOT IN (SELECT DISTINCT subject_id FROM epoch_features WHERE subject_id IS NOT NULL)
GROUP BY subject_id
