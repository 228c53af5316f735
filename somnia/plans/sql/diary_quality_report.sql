-- Per sheet: rows, repeats, and distinct rows missing a time, with an unusable time, or kept.
WITH d AS (SELECT DISTINCT * FROM sleep_diary),
c AS (
    SELECT sheet, gotosleep, finalawake, date_gotosleep IS NOT NULL AND (sheet = 'single_date' OR date_finalawake IS NOT NULL) AS dated,
           CASE WHEN length(gotosleep) - length(replace(gotosleep, ':', '')) = 2
                THEN regexp_replace(gotosleep, '[^0-9:]', '', 'g') END AS off_raw,
           CASE WHEN length(finalawake) - length(replace(finalawake, ':', '')) = 2
                THEN regexp_replace(finalawake, '[^0-9:]', '', 'g') END AS on_raw
    FROM d
), f AS (
    SELECT sheet,
           gotosleep IS NULL OR finalawake IS NULL OR trim(gotosleep) = '' OR trim(finalawake) = '' AS missing,
           dated AND coalesce(regexp_full_match(off_raw, '\d{1,2}:\d{1,2}:\d{1,2}') AND try_strptime(off_raw, '%H:%M:%S') IS NOT NULL
             AND regexp_full_match(on_raw, '\d{1,2}:\d{1,2}:\d{1,2}') AND try_strptime(on_raw, '%H:%M:%S') IS NOT NULL, false) AS kept
    FROM c
), per AS (
    SELECT sheet, count(*) AS n_distinct,
           count(*) FILTER (WHERE missing) AS n_missing,
           count(*) FILTER (WHERE NOT missing AND NOT kept) AS n_bad_time,
           count(*) FILTER (WHERE NOT missing AND kept) AS n_kept
    FROM f GROUP BY sheet
), tot AS (SELECT sheet, count(*) AS n_rows FROM sleep_diary GROUP BY sheet)
SELECT tot.sheet, n_rows, n_rows - n_distinct AS n_repeated, n_missing, n_bad_time, n_kept
FROM tot JOIN per USING (sheet)
