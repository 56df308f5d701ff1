-- Both sides of every pair. DuckDB lower-cases letter by letter, so the two letters with special
-- rules, the dotted capital I and the final sigma, are handled first.
SELECT *, lower(regexp_replace(
         replace(question, 'İ', 'i' || chr(775)), '(\pL)Σ($|\PL)', '\1ς\2', 'g')) AS lowered
FROM (
  SELECT id, is_duplicate,
         question1 IS NOT NULL AND question2 IS NOT NULL AS has_texts,
         has_texts AND is_duplicate IS NOT NULL AS is_complete,
         unnest([1, 2]) AS side,
         unnest([qid1, qid2]) AS qid,
         unnest([question1, question2]) AS question
  FROM question_pairs)
