WITH rare AS (
  SELECT * FROM question_stems ANTI JOIN stop_words USING (word)
  QUALIFY count(*) OVER (PARTITION BY word) <= 20)
SELECT a.qid AS qid1, b.qid AS qid2, count(*)::INT AS n_shared,
       any_value(len(list_intersect(a.stems, b.stems)) / list_unique(a.stems || b.stems)) AS jaccard
FROM rare a JOIN rare b ON a.word = b.word AND a.qid < b.qid
GROUP BY a.qid, b.qid
