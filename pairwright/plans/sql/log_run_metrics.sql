WITH written AS (
    SELECT 'preprocess' AS job, is_duplicate FROM question_pairs WHERE question1 || question2 IS NOT NULL
    UNION ALL
    SELECT 'ingest', is_duplicate FROM delivered_labels
), inputs AS (
    SELECT 'preprocess' AS job, count(*) AS n_read FROM question_pairs
    UNION ALL
    SELECT 'ingest', count(*) FROM pair_files
), counts AS (
    SELECT inputs.job, n_read, count(written.job) AS n_written,
           CASE inputs.job WHEN 'preprocess' THEN n_read - count(written.job) END AS n_dropped,
           count(*) FILTER (is_duplicate = 1) AS n_duplicate,
           count(*) FILTER (is_duplicate = 0) AS n_non_duplicate,
           count(written.job) - count(is_duplicate) AS n_unlabelled
    FROM inputs LEFT JOIN written ON inputs.job = written.job
    GROUP BY inputs.job, n_read
)
SELECT job, '1' AS run_id, metric, value::DOUBLE AS value
FROM counts UNPIVOT (value FOR metric IN (COLUMNS('^n_')))
UNION ALL
SELECT 'evaluate', run_name || '/' || epoch_no, metric, value
FROM evaluate_checkpoints UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (run_name, epoch_no))))
