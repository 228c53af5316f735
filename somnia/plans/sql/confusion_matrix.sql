-- uses: _scorer_pairs
-- Four confusion cells of the model against lab labels, empty ones kept, with row percentages.
WITH p AS (SELECT truth, predicted FROM _scorer_pairs WHERE source = 'model'),
cells AS (SELECT t.truth, q.predicted FROM (VALUES (0), (1)) t(truth), (VALUES (0), (1)) q(predicted)),
c AS (
    SELECT cells.truth, cells.predicted, count(p.truth) AS n
    FROM cells LEFT JOIN p ON p.truth = cells.truth AND p.predicted = cells.predicted
    GROUP BY cells.truth, cells.predicted
)
SELECT truth, predicted, n,
       CASE WHEN sum(n) OVER (PARTITION BY truth) > 0 THEN 100.0 * n / sum(n) OVER (PARTITION BY truth) END AS row_pct
FROM c
