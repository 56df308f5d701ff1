SELECT qid, norm, [x / greatest(norm, 1e-12) FOR x IN vector] AS unit_vector
FROM usable_embeddings
