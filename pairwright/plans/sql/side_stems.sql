-- The stems of each non-null text, in order.
WITH stemmed AS (
  SELECT id, side, list(stem ORDER BY place) AS stems
  FROM (SELECT id, side, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM side_tokens)
  JOIN stem_vocabulary USING (token)
  GROUP BY id, side)
SELECT question_sides.*, coalesce(stems, []) AS stems
FROM question_sides LEFT JOIN stemmed USING (id, side)
WHERE question IS NOT NULL
