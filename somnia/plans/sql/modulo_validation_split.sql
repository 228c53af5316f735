-- uses: build_training_windows
-- Labelled windows split by centre position modulo 10, with counts and sleep share.
SELECT CASE WHEN central_epoch_id % 10 = 0 THEN 'validation' ELSE 'train' END AS split,
       count(*) AS n, avg(label) AS sleep_share
FROM build_training_windows WHERE split = 'labelled' GROUP BY 1
