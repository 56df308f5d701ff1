-- One row per question whose embedding has 64 finite values.
SELECT DISTINCT qid, embedding, embedding::DOUBLE[] AS vector,
       sqrt(list_sum([x * x FOR x IN vector])) AS norm
FROM question_embeddings
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
