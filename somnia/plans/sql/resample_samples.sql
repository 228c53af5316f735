-- Each file on a 10 ms clock: every tick takes the nearest reading of its file, the earlier on a tie.
WITH r AS (
    SELECT DISTINCT ON (file_name, time) subject_id, file_name, time, x, y, z, temperature FROM accel_samples
), b AS (
    SELECT file_name, any_value(subject_id) AS subject_id,
           CAST(ceil(min(epoch_us(time)) / 10000) AS BIGINT) * 10000 AS t0,
           CAST(floor(max(epoch_us(time)) / 10000) AS BIGINT) * 10000 AS t1
    FROM r GROUP BY file_name
), ticks AS (
    SELECT subject_id, file_name, make_timestamp(unnest(generate_series(t0, t1, 10000))) AS tick FROM b
), prev AS (
    SELECT t.subject_id, t.file_name, t.tick, r.time AS pt, r.x AS px, r.y AS py, r.z AS pz, r.temperature AS ptemp
    FROM ticks t ASOF JOIN r ON r.file_name = t.file_name AND r.time <= t.tick
), nxt AS (
    SELECT t.file_name, t.tick, r.time AS nt, r.x AS nx, r.y AS ny, r.z AS nz, r.temperature AS ntemp
    FROM ticks t ASOF JOIN r ON r.file_name = t.file_name AND r.time >= t.tick
), c AS (
    SELECT p.*, n.nt, n.nx, n.ny, n.nz, n.ntemp,
           n.nt IS NOT NULL AND epoch_us(p.tick) - epoch_us(p.pt) > epoch_us(n.nt) - epoch_us(p.tick) AS use_next
    FROM prev p LEFT JOIN nxt n ON n.file_name = p.file_name AND n.tick = p.tick
)
SELECT subject_id, file_name, tick,
       CASE WHEN use_next THEN nx ELSE px END AS x, CASE WHEN use_next THEN ny ELSE py END AS y,
       CASE WHEN use_next THEN nz ELSE pz END AS z, CASE WHEN use_next THEN ntemp ELSE ptemp END AS temperature
FROM c
