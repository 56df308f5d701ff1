WITH sums AS (
  SELECT id, side, place, sum(idf * value) AS total
  FROM (
    SELECT id, side, idf, unnest(embedding)::DOUBLE AS value, unnest(range(32)) AS place
    FROM side_terms JOIN term_idf USING (term) JOIN word_vectors USING (term)
    WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32)
  GROUP BY id, side, place),
zeros AS (SELECT id, list_resize([]::DOUBLE[], 32, 0) AS vector FROM question_pairs)
SELECT id,
       coalesce(list(total ORDER BY place) FILTER (side = 1), vector) AS q1_vector,
       coalesce(list(total ORDER BY place) FILTER (side = 2), vector) AS q2_vector
FROM zeros LEFT JOIN sums USING (id)
GROUP BY id, vector
