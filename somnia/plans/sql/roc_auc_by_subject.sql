-- uses: _scored_labels
-- Exact ROC AUC (ties count one half) per subject and overall (subject NULL); NULL without both classes.
WITH g AS (
    SELECT subject_id, false AS overall, y, p FROM _scored_labels
    UNION ALL
    SELECT NULL, true, y, p FROM _scored_labels
), c AS (
    SELECT subject_id, overall, p, count(*) FILTER (WHERE y = 1) AS c1, count(*) FILTER (WHERE y = 0) AS c0
    FROM g GROUP BY subject_id, overall, p
), cum AS (
    SELECT *, coalesce(sum(c0) OVER (PARTITION BY subject_id, overall ORDER BY p
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below0
    FROM c
), a AS (
    SELECT subject_id, overall, sum(c1 + c0) AS n, sum(c1) AS n1, sum(c0) AS n0, sum(c1 * (below0 + 0.5 * c0)) AS num
    FROM cum GROUP BY subject_id, overall
)
SELECT subject_id, n, CASE WHEN n1 > 0 AND n0 > 0 THEN num / (n1 * n0) END AS auc FROM a
