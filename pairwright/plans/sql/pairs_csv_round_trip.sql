SELECT * REPLACE (nullif(question1, '') AS question1, nullif(question2, '') AS question2)
FROM question_pairs
