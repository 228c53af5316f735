-- uses: _scored_labels
-- Mean binary cross-entropy with p clipped to [1e-7, 1 - 1e-7], per subject and overall (subject NULL).
WITH q AS (SELECT subject_id, y, least(greatest(p, 1e-7), 1 - 1e-7) AS p FROM _scored_labels)
SELECT subject_id, count(*) AS n, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss FROM q GROUP BY subject_id
UNION ALL
SELECT NULL, count(*), avg(-(y * ln(p) + (1 - y) * ln(1 - p))) FROM q
