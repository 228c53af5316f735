-- uses: build_training_windows, subject_folds
-- Every fifth lab subject in id order is a test subject; labelled window counts per subject.
WITH t AS (
    SELECT subject_id FROM (SELECT subject_id, row_number() OVER (ORDER BY subject_id) AS rn FROM subject_folds)
    WHERE rn % 5 = 0
)
SELECT w.subject_id, CASE WHEN t.subject_id IS NOT NULL THEN 'test' ELSE 'train' END AS split, count(*) AS n_windows
FROM build_training_windows w LEFT JOIN t ON t.subject_id = w.subject_id
WHERE w.split = 'labelled' GROUP BY w.subject_id, t.subject_id
