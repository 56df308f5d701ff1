SELECT (row_number() OVER (ORDER BY count(*) DESC, question))::INT AS place, question, count(*) AS n
FROM question_sides
WHERE is_complete
GROUP BY question
QUALIFY place <= 10
