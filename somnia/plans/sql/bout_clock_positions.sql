-- uses: sleep_bouts
-- Model bouts on a noon-to-noon clock: seconds since noon of the start and of the end plus one epoch.
WITH b AS (
    SELECT subject_id, bout_start, bout_end + INTERVAL 30 SECOND AS drawn_end FROM sleep_bouts WHERE source = 'model'
)
SELECT subject_id, bout_start,
       CAST(((hour(bout_start) * 3600 + minute(bout_start) * 60 + second(bout_start)) - 43200 + 86400) % 86400 AS INTEGER)
           AS start_offset_s,
       CAST(((hour(drawn_end) * 3600 + minute(drawn_end) * 60 + second(drawn_end)) - 43200 + 86400) % 86400 AS INTEGER)
           AS end_offset_s
FROM b
