-- uses: _nightly_long
-- Each scorer's nightly metric beside the lab scorer's on nights where both are known.
SELECT l.source, l.metric, l.subject_id, l.episode_id, l.v AS value, p.v AS psg_value
FROM _nightly_long l
JOIN _nightly_long p ON p.source = 'psg' AND p.subject_id = l.subject_id AND p.episode_id = l.episode_id
                        AND p.metric = l.metric
WHERE l.source <> 'psg' AND l.v IS NOT NULL AND p.v IS NOT NULL
