-- uses: participation_grid, sleep_diary_intervals, nightly_sleep_report
-- Diary night length beside each scorer's sleep time; nights are numbered without the lab day, as in the nightly report.
WITH n AS (
    SELECT subject_id, lights_off, lights_on FROM sleep_diary_intervals WHERE NOT is_nap
), hit AS (
    SELECT g.subject_id, g.epoch_ts, n.lights_off, n.lights_on,
           row_number() OVER (PARTITION BY g.subject_id, g.epoch_ts ORDER BY n.lights_off DESC, n.lights_on DESC) AS rn
    FROM participation_grid g
    JOIN n ON n.subject_id = g.subject_id AND n.lights_off <= g.epoch_ts AND g.epoch_ts < n.lights_on
    WHERE NOT g.lab_day
), nights AS (
    SELECT subject_id, lights_off, lights_on,
           CAST(dense_rank() OVER (PARTITION BY subject_id ORDER BY lights_off) AS INTEGER) AS episode_id
    FROM (SELECT DISTINCT subject_id, lights_off, lights_on FROM hit WHERE rn = 1)
)
SELECT r.source, r.subject_id, r.episode_id, n.lights_off,
       epoch(n.lights_on - n.lights_off) / 60.0 AS diary_minutes, r.tst,
       r.tst - epoch(n.lights_on - n.lights_off) / 60.0 AS diff_minutes
FROM nightly_sleep_report r JOIN nights n ON n.subject_id = r.subject_id AND n.episode_id = r.episode_id
