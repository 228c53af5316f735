-- uses: _kept_samples
-- Row-count epochs with every z-scored reading (4 decimals, half-even) in time order.
WITH st AS (
    SELECT subject_id, avg(x) AS mx, stddev_samp(x) AS sx, avg(y) AS my, stddev_samp(y) AS sy,
           avg(z) AS mz, stddev_samp(z) AS sz, avg(temperature) AS mt, stddev_samp(temperature) AS stt
    FROM _kept_samples GROUP BY subject_id
)
SELECT k.subject_id, CAST(k.pos // 3000 AS BIGINT) AS epoch_id,
       make_timestamp(epoch_us(min(k.time)) // 30000000 * 30000000) AS epoch_ts,
       list(round_even((k.x - mx) / sx, 4) ORDER BY k.pos) AS x, list(round_even((k.y - my) / sy, 4) ORDER BY k.pos) AS y,
       list(round_even((k.z - mz) / sz, 4) ORDER BY k.pos) AS z, list(round_even((k.temperature - mt) / stt, 4) ORDER BY k.pos) AS temp
FROM _kept_samples k JOIN st ON st.subject_id = k.subject_id
GROUP BY k.subject_id, k.pos // 3000
