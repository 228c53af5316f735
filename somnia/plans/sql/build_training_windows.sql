-- uses: _window_epochs
-- Every run of 21 consecutive positions of a subject's set, tagged by its 11th epoch.
SELECT subject_id, split, CAST(pos AS BIGINT) AS central_epoch_id, grid_ts AS central_epoch_ts,
       CAST(label AS FLOAT) AS label, generate_series(pos - 10, pos + 10) AS epoch_id
FROM _window_epochs WHERE pos >= 10 AND pos <= n_in_set - 11
