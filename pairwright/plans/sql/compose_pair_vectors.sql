SELECT id, is_duplicate,
       a.embedding || b.embedding
         || [abs(uv[1] - uv[2]) FOR uv IN list_zip(a.embedding, b.embedding)]
         || [uv[1] * uv[2] FOR uv IN list_zip(a.embedding, b.embedding)] AS composed,
       code_diff
FROM question_pairs
JOIN question_word_features USING (id)
JOIN usable_embeddings a ON a.qid = qid1
JOIN usable_embeddings b ON b.qid = qid2
