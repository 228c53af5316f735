-- uses: _kept_samples
-- Row-count epochs of z-scored readings (4 decimals, half-even), max-pooled into 3 blocks of 1000.
WITH st AS (
    SELECT subject_id, avg(x) AS mx, stddev_samp(x) AS sx, avg(y) AS my, stddev_samp(y) AS sy,
           avg(z) AS mz, stddev_samp(z) AS sz, avg(temperature) AS mt, stddev_samp(temperature) AS stt
    FROM _kept_samples GROUP BY subject_id
), z AS (
    SELECT k.subject_id, k.pos // 3000 AS epoch_id, (k.pos % 3000) // 1000 AS block, k.time,
           round_even((k.x - mx) / sx, 4) AS x, round_even((k.y - my) / sy, 4) AS y,
           round_even((k.z - mz) / sz, 4) AS z, round_even((k.temperature - mt) / stt, 4) AS t
    FROM _kept_samples k JOIN st USING (subject_id)
), e AS (
    SELECT subject_id, epoch_id, min(time) AS first_ts,
           max(x) FILTER (WHERE block = 0) AS x0, max(x) FILTER (WHERE block = 1) AS x1, max(x) FILTER (WHERE block = 2) AS x2,
           max(y) FILTER (WHERE block = 0) AS y0, max(y) FILTER (WHERE block = 1) AS y1, max(y) FILTER (WHERE block = 2) AS y2,
           max(z) FILTER (WHERE block = 0) AS z0, max(z) FILTER (WHERE block = 1) AS z1, max(z) FILTER (WHERE block = 2) AS z2,
           max(t) FILTER (WHERE block = 0) AS t0, max(t) FILTER (WHERE block = 1) AS t1, max(t) FILTER (WHERE block = 2) AS t2
    FROM z GROUP BY subject_id, epoch_id
)
SELECT subject_id, CAST(epoch_id AS BIGINT) AS epoch_id,
       make_timestamp(epoch_us(first_ts) // 30000000 * 30000000) AS epoch_ts,
       [x0, x1, x2] AS x, [y0, y1, y2] AS y, [z0, z1, z2] AS z, [t0, t1, t2] AS temp
FROM e
