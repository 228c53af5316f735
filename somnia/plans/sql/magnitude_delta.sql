-- uses: normalized_epochs
-- Element-wise norm of the pooled x, y, z values and its first difference (first element 0).
WITH n AS (
    SELECT subject_id, epoch_ts,
           sqrt(x[1] * x[1] + y[1] * y[1] + z[1] * z[1]) AS n1,
           sqrt(x[2] * x[2] + y[2] * y[2] + z[2] * z[2]) AS n2,
           sqrt(x[3] * x[3] + y[3] * y[3] + z[3] * z[3]) AS n3
    FROM normalized_epochs
)
SELECT subject_id, epoch_ts, [n1, n2, n3] AS norm, [0.0, n2 - n1, n3 - n2] AS delta FROM n
