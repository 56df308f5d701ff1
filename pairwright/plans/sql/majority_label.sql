SELECT question, count(*) AS n_votes, sum(is_duplicate)::BIGINT AS n_duplicate,
       (avg(is_duplicate) > 0.5)::INT AS majority
FROM question_sides
WHERE has_texts AND is_duplicate IN (0, 1)
GROUP BY question
