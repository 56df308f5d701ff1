SELECT (row_number() OVER (ORDER BY sum(n) DESC, word))::INT AS place,
       word,
       coalesce(sum(n) FILTER (side = 1), 0)::BIGINT AS n_question1,
       coalesce(sum(n) FILTER (side = 2), 0)::BIGINT AS n_question2,
       sum(n)::BIGINT AS n_total
FROM word_frequency
GROUP BY word
QUALIFY place <= 50
