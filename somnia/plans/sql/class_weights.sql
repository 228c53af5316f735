-- uses: build_training_windows
-- Per class of labelled windows: count, share and weight 0.5 / share.
WITH c AS (
    SELECT CAST(label AS INTEGER) AS label, count(*) AS n FROM build_training_windows WHERE split = 'labelled' GROUP BY 1
)
SELECT label, n, n / sum(n) OVER () AS share, 0.5 / (n / sum(n) OVER ()) AS weight FROM c
