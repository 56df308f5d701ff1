SELECT id,
       any_value(array_to_string(tokens, ' ')) FILTER (side = 1) AS question1,
       any_value(array_to_string(tokens, ' ')) FILTER (side = 2) AS question2
FROM side_tokens
GROUP BY id
