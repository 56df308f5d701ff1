WITH questions AS (
  SELECT count(*) AS n FROM question_sides WHERE is_complete GROUP BY qid),
pairs AS (
  SELECT count(*) AS n_rows,
         count(*) FILTER (NOT is_complete) AS n_dropped,
         count(*) FILTER (is_complete AND is_duplicate = 1) AS n_duplicate,
         count(*) FILTER (is_complete AND is_duplicate = 0) AS n_non_duplicate
  FROM question_sides WHERE side = 1)
SELECT *,
       100 * n_duplicate / nullif(n_rows - n_dropped, 0) AS duplicate_pct,
       100 * n_non_duplicate / nullif(n_rows - n_dropped, 0) AS non_duplicate_pct,
       (SELECT count(*) FROM questions) AS n_questions,
       (SELECT count(*) FROM questions WHERE n > 1) AS n_repeated,
       (SELECT round_even(10000 * count(*) FILTER (n > 1) / nullif(count(*), 0), 0) / 100
        FROM questions) AS repeated_pct,
       (SELECT max(n) FROM questions) AS max_repeats
FROM pairs
