-- Readings with NaN as NULL, each file's last (rows mod 3000) readings by time dropped, and each
-- subject's kept readings numbered from 0 in time order (ties by file name).
-- NaN is detected through the value's text: Parquet min/max statistics omit NaN, and a plain
-- isnan() on the scanned column can be folded to false from them.
WITH n AS (
    SELECT subject_id, file_name, time, x, y, z, temperature,
           CAST(x AS VARCHAR) ILIKE '%nan' AS nx, CAST(y AS VARCHAR) ILIKE '%nan' AS ny,
           CAST(z AS VARCHAR) ILIKE '%nan' AS nz, CAST(temperature AS VARCHAR) ILIKE '%nan' AS nt
    FROM accel_samples
), s AS (
    SELECT subject_id, file_name, time,
           CASE WHEN NOT nx THEN x END AS x, CASE WHEN NOT ny THEN y END AS y,
           CASE WHEN NOT nz THEN z END AS z, CASE WHEN nt IS NOT TRUE THEN temperature END AS temperature,
           nx OR ny OR nz AS has_nan
    FROM n
), f AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY time) - 1 AS fpos,
           count(*) OVER (PARTITION BY file_name) AS frows
    FROM s
)
SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY time, file_name) - 1 AS pos
FROM f WHERE fpos < frows - frows % 3000
