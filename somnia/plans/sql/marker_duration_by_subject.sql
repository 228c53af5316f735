-- uses: light_marker_durations, parse_psg_stages
-- Marker lights-off hours beside lab-scored sleep minutes between the markers, per subject.
SELECT m.subject_id, m.hours,
       CASE WHEN m.hours IS NOT NULL
            THEN 0.5 * coalesce(sum(p.psg_sleep) FILTER (WHERE p.epoch_ts >= m.lights_off AND p.epoch_ts < m.lights_on), 0)
       END AS psg_tst_minutes
FROM light_marker_durations m
LEFT JOIN parse_psg_stages p ON p.subject_id = m.subject_id
GROUP BY m.subject_id, m.hours, m.lights_off, m.lights_on
