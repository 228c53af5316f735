-- uses: nightly_sleep_report
-- Nightly metrics in long form: (source, subject, episode, metric, value).
SELECT source, subject_id, episode_id, 'tst' AS metric, tst AS v FROM nightly_sleep_report
UNION ALL SELECT source, subject_id, episode_id, 'seef', seef FROM nightly_sleep_report
UNION ALL SELECT source, subject_id, episode_id, 'sol', sol FROM nightly_sleep_report
UNION ALL SELECT source, subject_id, episode_id, 'waso', waso FROM nightly_sleep_report
