SELECT *, abs(freq_qid1 - freq_qid2) AS freq_diff, freq_qid1 + freq_qid2 AS freq_sum
FROM (
  SELECT id, count(*) OVER (PARTITION BY qid1) AS freq_qid1,
         count(*) OVER (PARTITION BY qid2) AS freq_qid2
  FROM question_pairs
  WHERE question1 IS NOT NULL AND question2 IS NOT NULL)
