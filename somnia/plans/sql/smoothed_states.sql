-- uses: merge_scorer_timeline
-- Model states smoothed in three passes with runs recomputed before each: wake runs under 20 become
-- sleep, then sleep runs under 20 become wake, then wake runs under 120 become sleep.
WITH s0 AS (
    SELECT subject_id, epoch_ts, pred AS state, pred AS v FROM merge_scorer_timeline
), r1 AS (
    SELECT *, sum(CASE WHEN v IS NOT NULL AND pv IS NOT NULL AND v <> pv THEN 1 ELSE 0 END)
                  OVER (PARTITION BY subject_id ORDER BY epoch_ts ROWS UNBOUNDED PRECEDING) AS run
    FROM (SELECT *, lag(v) OVER (PARTITION BY subject_id ORDER BY epoch_ts) AS pv FROM s0)
), s1 AS (
    SELECT subject_id, epoch_ts, state,
           CASE WHEN v = 0 AND count(v) OVER (PARTITION BY subject_id, run) < 20 THEN 1 ELSE v END AS v
    FROM r1
), r2 AS (
    SELECT *, sum(CASE WHEN v IS NOT NULL AND pv IS NOT NULL AND v <> pv THEN 1 ELSE 0 END)
                  OVER (PARTITION BY subject_id ORDER BY epoch_ts ROWS UNBOUNDED PRECEDING) AS run
    FROM (SELECT *, lag(v) OVER (PARTITION BY subject_id ORDER BY epoch_ts) AS pv FROM s1)
), s2 AS (
    SELECT subject_id, epoch_ts, state,
           CASE WHEN v = 1 AND count(v) OVER (PARTITION BY subject_id, run) < 20 THEN 0 ELSE v END AS v
    FROM r2
), r3 AS (
    SELECT *, sum(CASE WHEN v IS NOT NULL AND pv IS NOT NULL AND v <> pv THEN 1 ELSE 0 END)
                  OVER (PARTITION BY subject_id ORDER BY epoch_ts ROWS UNBOUNDED PRECEDING) AS run
    FROM (SELECT *, lag(v) OVER (PARTITION BY subject_id ORDER BY epoch_ts) AS pv FROM s2)
)
SELECT subject_id, epoch_ts, state,
       CASE WHEN v = 0 AND count(v) OVER (PARTITION BY subject_id, run) < 120 THEN 1 ELSE v END AS smoothed
FROM r3
