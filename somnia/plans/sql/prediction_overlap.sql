-- Epochs scored by both an ordinary and an out-of-fold prediction file.
SELECT subject_id, epoch_ts,
       min(file_name) FILTER (WHERE NOT starts_with(file_name, 'model_excl_')) AS ordinary_file,
       min(file_name) FILTER (WHERE starts_with(file_name, 'model_excl_')) AS cv_file,
       count(*) AS n_rows
FROM model_predictions
GROUP BY subject_id, epoch_ts
HAVING ordinary_file IS NOT NULL AND cv_file IS NOT NULL
