SELECT column_name,
       count(*) AS n_rows,
       count(*) - count(cell) AS n_null,
       count(*) > count(cell) AS has_null,
       count(DISTINCT cell) AS n_distinct,
       (min(length(cell)) FILTER (column_name LIKE 'question%'))::INT AS min_length,
       (max(length(cell)) FILTER (column_name LIKE 'question%'))::INT AS max_length
FROM (SELECT COLUMNS(*)::VARCHAR FROM question_pairs)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id, qid1, qid2, question1, question2, is_duplicate))
GROUP BY column_name
