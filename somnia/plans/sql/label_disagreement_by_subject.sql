-- uses: parse_psg_stages, parse_aws_labels
-- Share of lab epochs where actigraphy differs or is missing, subjects ranked from the highest share.
WITH j AS (
    SELECT p.subject_id, p.psg_sleep, a.aws_sleep
    FROM parse_psg_stages p
    LEFT JOIN parse_aws_labels a ON a.subject_id = p.subject_id AND a.minute_ts = date_trunc('minute', p.epoch_ts)
), s AS (
    SELECT subject_id, count(*) AS n,
           100.0 * count(*) FILTER (WHERE aws_sleep IS NULL OR aws_sleep <> psg_sleep) / count(*) AS disagree_pct
    FROM j GROUP BY subject_id
)
SELECT subject_id, n, disagree_pct, CAST(row_number() OVER (ORDER BY disagree_pct DESC, subject_id) AS INTEGER) AS rank
FROM s
