-- uses: parse_psg_stages
-- Lab subjects in 3 contiguous folds of sorted ids, larger folds first.
SELECT subject_id, CAST(ntile(3) OVER (ORDER BY subject_id) AS INTEGER) AS fold
FROM (SELECT DISTINCT subject_id FROM parse_psg_stages)
