-- The lower-case pieces of each text between Unicode white space.
SELECT *, regexp_extract_all(coalesce(lowered, ''), '[^\t-\r\x{85}\pZ]+') AS words
FROM question_sides
