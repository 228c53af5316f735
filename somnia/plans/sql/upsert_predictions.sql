-- One current score per subject and epoch: out-of-fold first, then larger score, then smaller file.
WITH r AS (
    SELECT *, starts_with(file_name, 'model_excl_') AS is_cv,
           row_number() OVER (PARTITION BY subject_id, epoch_ts
                              ORDER BY starts_with(file_name, 'model_excl_') DESC, score DESC, file_name) AS rn
    FROM model_predictions
)
SELECT subject_id, epoch_ts, score, CAST(score > 0.5 AS INTEGER) AS pred, is_cv, file_name FROM r WHERE rn = 1
