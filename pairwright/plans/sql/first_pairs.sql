SELECT *, (row_number() OVER (ORDER BY id))::INT AS row_no
FROM question_pairs
QUALIFY row_no <= 5000
