-- uses: upsert_predictions, sleep_diary_intervals
-- Every stretch of a noon-to-noon day is weighed: sleep minus wake epochs, then length in time, then start.
WITH e AS (
    SELECT subject_id, epoch_ts, pred, CAST(epoch_ts - INTERVAL 12 HOUR AS DATE) AS noon_day FROM upsert_predictions
), c AS (
    SELECT *, sum(pred) OVER w AS slept, sum(1 - pred) OVER w AS woke
    FROM e WINDOW w AS (PARTITION BY subject_id, noon_day ORDER BY epoch_ts)
), s AS (
    SELECT a.subject_id, a.noon_day, a.epoch_ts AS sleep_start, b.epoch_ts + INTERVAL 30 SECOND AS sleep_end,
           b.slept - a.slept + a.pred AS n_sleep, b.woke - a.woke + 1 - a.pred AS n_wake
    FROM c a JOIN c b ON a.subject_id = b.subject_id AND a.noon_day = b.noon_day AND a.epoch_ts <= b.epoch_ts
    WHERE a.pred = 1 AND b.pred = 1
), m AS (
    SELECT subject_id, noon_day,
           arg_min(s, {'a': n_wake - n_sleep, 'b': epoch_us(sleep_end) - epoch_us(sleep_start), 'c': sleep_start}) AS s
    FROM s GROUP BY subject_id, noon_day
)
SELECT subject_id, noon_day, s.sleep_start AS sleep_start, s.sleep_end AS sleep_end, s.n_sleep / 2.0 AS sleep_minutes, s.n_wake / 2.0 AS wake_minutes,
       EXISTS (SELECT 1 FROM sleep_diary_intervals d
               WHERE d.subject_id = m.subject_id AND NOT is_nap AND lights_off < lights_on
                 AND lights_off < m.s.sleep_end AND lights_on > m.s.sleep_start) AS has_diary
FROM m
