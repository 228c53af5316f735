-- uses: _window_epochs
-- Labelled windows flattened time-major: 63 steps of (x, y, z, norm, temp).
WITH e AS (SELECT * FROM _window_epochs WHERE split = 'labelled'),
w AS (SELECT subject_id, pos AS centre, label FROM e WHERE pos >= 10 AND pos <= n_in_set - 11),
steps AS (
    SELECT w.subject_id, w.centre, w.label, k.j * 3 + i.b AS step,
           e.x[i.b + 1] AS xv, e.y[i.b + 1] AS yv, e.z[i.b + 1] AS zv, e.temp[i.b + 1] AS tv
    FROM w, range(0, 21) k(j), range(0, 3) i(b), e
    WHERE e.subject_id = w.subject_id AND e.pos = w.centre - 10 + k.j
)
SELECT subject_id, CAST(centre AS BIGINT) AS central_epoch_id, CAST(label AS FLOAT) AS label,
       flatten(list([xv, yv, zv, sqrt(xv * xv + yv * yv + zv * zv), tv] ORDER BY step)) AS features
FROM steps GROUP BY subject_id, centre, label
