-- uses: _nightly_long
-- Count, mean, extremes and linearly interpolated quartiles of each nightly metric per scorer.
SELECT source, metric, count(*) AS n, avg(v) AS mean, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM _nightly_long WHERE v IS NOT NULL GROUP BY source, metric
