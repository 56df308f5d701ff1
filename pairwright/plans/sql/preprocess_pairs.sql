SELECT id, a.qid AS qid1, b.qid AS qid2,
       array_to_string(a.stems, ' ') AS question1, array_to_string(b.stems, ' ') AS question2,
       a.is_duplicate
FROM side_stems a JOIN side_stems b USING (id)
WHERE a.side = 1 AND b.side = 2
