-- uses: _nightly_long
-- Agreement statistics of each scorer (method 1) with the lab scorer (method 2) from rounded means and deviations.
WITH s AS (
    SELECT source, metric, round_even(avg(v), 2) AS m, round_even(stddev_samp(v), 2) AS s
    FROM _nightly_long WHERE v IS NOT NULL GROUP BY source, metric
), c AS (
    SELECT a.source, a.metric, a.m AS m1, a.s AS s1, b.m AS m2, b.s AS s2, a.m - b.m AS d,
           sqrt((a.s * a.s + b.s * b.s) / 2) AS p
    FROM s a JOIN s b ON b.source = 'psg' AND b.metric = a.metric
    WHERE a.source <> 'psg'
)
SELECT source, metric, m1 AS mean_1, s1 AS sd_1, m2 AS mean_2, s2 AS sd_2, d AS bias,
       d - 12.7062 * s1 AS bias_lo, d + 12.7062 * s1 AS bias_hi,
       d - 1.96 * s1 AS loa_lo, d + 1.96 * s1 AS loa_hi, 1.96 * s1 AS mdc,
       CASE WHEN p <> 0 THEN abs(d) / p END AS std_diff,
       CASE WHEN abs(m1) + abs(m2) <> 0 THEN 50 * abs(d) / (abs(m1) + abs(m2)) END AS smape,
       CASE WHEN s1 * s1 + s2 * s2 <> 0 THEN (s1 * s1 - s2 * s2) / (s1 * s1 + s2 * s2) END AS var_ratio
FROM c
