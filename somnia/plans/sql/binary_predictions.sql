-- Every prediction row with its strict 0.5-threshold prediction.
SELECT file_name, subject_id, epoch_ts, score, CAST(score > 0.5 AS INTEGER) AS pred FROM model_predictions
