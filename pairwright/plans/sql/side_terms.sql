-- One row per occurrence of a term in a raw text.
SELECT id, side, unnest(regexp_extract_all(question, '[\pL\pN_]{2,}')) AS term
FROM question_sides
