WITH sides AS (
  SELECT id, side, length(question)::INT AS n_chars, len(string_split(question, ' '))::INT AS n_words,
         list_distinct([regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
                        FOR piece IN string_split(lowered, ' ')]) AS words
  FROM question_sides WHERE has_texts)
SELECT id, a.n_chars AS q1len, b.n_chars AS q2len, a.n_words AS q1_n_words, b.n_words AS q2_n_words,
       abs(a.n_words - b.n_words) AS diff_words,
       len(list_intersect(a.words, b.words))::INT AS word_common,
       (len(a.words) + len(b.words))::INT AS word_total,
       word_common / word_total AS word_share
FROM sides a JOIN sides b USING (id)
WHERE a.side = 1 AND b.side = 2
