-- uses: _scorer_pairs
-- Per scorer: per-class precision, recall, F1 and support, then accuracy, macro and weighted rows.
WITH c AS (
    SELECT source, cls,
           count(*) FILTER (WHERE truth = cls AND predicted = cls) AS tp,
           count(*) FILTER (WHERE truth <> cls AND predicted = cls) AS fp,
           count(*) FILTER (WHERE truth = cls AND predicted <> cls) AS fn,
           count(*) FILTER (WHERE truth = cls) AS support
    FROM _scorer_pairs, (VALUES (0), (1)) v(cls)
    GROUP BY source, cls
), m AS (
    SELECT source, cls, tp, support,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
           CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
    FROM c
)
SELECT source, CAST(cls AS VARCHAR) AS label, precision, recall, f1, support FROM m
UNION ALL
SELECT source, 'macro', avg(precision), avg(recall), avg(f1), sum(support) FROM m GROUP BY source
UNION ALL
SELECT source, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)
FROM m GROUP BY source
UNION ALL
SELECT source, 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support), sum(support)
FROM m GROUP BY source
