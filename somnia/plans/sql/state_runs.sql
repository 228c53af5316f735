-- uses: merge_scorer_timeline
-- Run id and run length of the model state; a NULL neither starts a run nor counts in its length.
WITH s AS (
    SELECT subject_id, epoch_ts, pred AS state,
           lag(pred) OVER (PARTITION BY subject_id ORDER BY epoch_ts) AS prev
    FROM merge_scorer_timeline
), r AS (
    SELECT *, sum(CASE WHEN state IS NOT NULL AND prev IS NOT NULL AND state <> prev THEN 1 ELSE 0 END)
                  OVER (PARTITION BY subject_id ORDER BY epoch_ts ROWS UNBOUNDED PRECEDING) AS run_id
    FROM s
)
SELECT subject_id, epoch_ts, state, CAST(run_id AS BIGINT) AS run_id,
       count(state) OVER (PARTITION BY subject_id, run_id) AS run_length
FROM r
