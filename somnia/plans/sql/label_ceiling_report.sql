-- uses: parse_psg_stages, parse_aws_labels, parse_baseline_wall_clock
-- Per class: lab scored against actigraphy (A), the baseline against lab (B), and the F1 gap B - A.
WITH pairs AS (
    SELECT 'a' AS s, a.aws_sleep AS truth, p.psg_sleep AS pred
    FROM parse_psg_stages p
    JOIN parse_aws_labels a ON a.subject_id = p.subject_id AND a.minute_ts = date_trunc('minute', p.epoch_ts)
    WHERE a.aws_sleep IS NOT NULL
    UNION ALL
    SELECT 'b', p.psg_sleep, b.biobank_sleep
    FROM parse_psg_stages p
    JOIN parse_baseline_wall_clock b ON b.subject_id = p.subject_id AND b.epoch_ts = p.epoch_ts
    WHERE b.biobank_sleep IS NOT NULL
), c AS (
    SELECT s, cls,
           count(*) FILTER (WHERE truth = cls AND pred = cls) AS tp,
           count(*) FILTER (WHERE truth <> cls AND pred = cls) AS fp,
           count(*) FILTER (WHERE truth = cls AND pred <> cls) AS fn,
           count(*) FILTER (WHERE truth = cls) AS support
    FROM pairs, (VALUES (0), (1)) v(cls) GROUP BY s, cls
), m AS (
    SELECT s, cls, support,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
           CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
    FROM c
)
SELECT a.cls AS class, a.precision AS precision_a, a.recall AS recall_a, a.f1 AS f1_a, a.support AS support_a,
       b.precision AS precision_b, b.recall AS recall_b, b.f1 AS f1_b, b.support AS support_b, b.f1 - a.f1 AS f1_gap
FROM m a JOIN m b ON a.cls = b.cls AND a.s = 'a' AND b.s = 'b'
