SELECT a.qid AS qid1, b.qid AS qid2,
       count(*) / (any_value(len(a.stems) + len(b.stems)) - count(*)) AS jaccard
FROM question_stems a JOIN question_stems b ON a.word = b.word AND a.qid < b.qid
GROUP BY a.qid, b.qid
HAVING jaccard >= 0.8
