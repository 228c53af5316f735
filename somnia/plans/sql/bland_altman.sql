-- uses: paired_nights
-- Bias and 95% limits of agreement (population deviation) per scorer and metric over paired nights.
WITH s AS (
    SELECT source, metric, count(*) AS n, avg(value - psg_value) AS bias, stddev_pop(value - psg_value) AS sd
    FROM paired_nights GROUP BY source, metric
)
SELECT source, metric, n, bias, sd, bias - 1.96 * sd AS loa_lo, bias + 1.96 * sd AS loa_hi FROM s
