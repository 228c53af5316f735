-- uses: participation_grid, merge_scorer_timeline, sleep_diary_intervals
-- Nightly TRT, TST, efficiency, onset latency and WASO per scorer, subject and diary night, lab day excluded.
WITH k AS (
    SELECT subject_id, epoch_ts FROM participation_grid WHERE NOT lab_day
), n AS (
    SELECT subject_id, lights_off, lights_on FROM sleep_diary_intervals WHERE NOT is_nap
), hit AS (
    SELECT k.subject_id, k.epoch_ts, n.lights_off,
           row_number() OVER (PARTITION BY k.subject_id, k.epoch_ts ORDER BY n.lights_off DESC, n.lights_on DESC) AS rn
    FROM k JOIN n ON n.subject_id = k.subject_id AND n.lights_off <= k.epoch_ts AND k.epoch_ts < n.lights_on
), h AS (
    SELECT subject_id, epoch_ts, lights_off FROM hit WHERE rn = 1
), num AS (
    SELECT subject_id, lights_off,
           CAST(dense_rank() OVER (PARTITION BY subject_id ORDER BY lights_off) AS INTEGER) AS episode_id
    FROM (SELECT DISTINCT subject_id, lights_off FROM h)
), tagged AS (
    SELECT h.subject_id, h.epoch_ts, num.episode_id FROM h JOIN num USING (subject_id, lights_off)
), st AS (
    SELECT 'model' AS source, t.subject_id, t.epoch_ts, t.episode_id, m.pred AS state
    FROM tagged t JOIN merge_scorer_timeline m USING (subject_id, epoch_ts)
    UNION ALL
    SELECT 'biobank', t.subject_id, t.epoch_ts, t.episode_id, m.biobank_sleep
    FROM tagged t JOIN merge_scorer_timeline m USING (subject_id, epoch_ts)
    UNION ALL
    SELECT 'psg', t.subject_id, t.epoch_ts, t.episode_id, m.psg_sleep
    FROM tagged t JOIN merge_scorer_timeline m USING (subject_id, epoch_ts)
    UNION ALL
    SELECT 'aws', t.subject_id, t.epoch_ts, t.episode_id, m.aws_sleep
    FROM tagged t JOIN merge_scorer_timeline m USING (subject_id, epoch_ts)
), night AS (
    SELECT source, subject_id, episode_id, count(*) AS n, coalesce(sum(state), 0) AS sl,
           min(epoch_ts) AS first_ts, min(epoch_ts) FILTER (WHERE state = 1) AS onset
    FROM st GROUP BY source, subject_id, episode_id
), wake AS (
    SELECT st.source, st.subject_id, st.episode_id, count(*) AS wn
    FROM st JOIN night USING (source, subject_id, episode_id)
    WHERE st.state = 0 AND st.epoch_ts > night.onset
    GROUP BY st.source, st.subject_id, st.episode_id
)
SELECT night.source, night.subject_id, night.episode_id,
       CAST(n * 0.5 AS DOUBLE) AS trt, CAST(sl * 0.5 AS DOUBLE) AS tst, CAST(sl AS DOUBLE) / n AS seef,
       epoch(onset - first_ts) / 60.0 AS sol,
       CASE WHEN wake.wn > 0 THEN wake.wn * 0.5 END AS waso
FROM night LEFT JOIN wake USING (source, subject_id, episode_id)
