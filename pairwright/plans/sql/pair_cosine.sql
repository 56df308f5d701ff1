SELECT id, is_duplicate,
       coalesce(list_dot_product(a.vector, b.vector) / nullif(a.norm * b.norm, 0), 0) AS cosine,
       (cosine >= 0.5)::INT AS prediction
FROM question_pairs
JOIN usable_embeddings a ON a.qid = qid1
JOIN usable_embeddings b ON b.qid = qid2
