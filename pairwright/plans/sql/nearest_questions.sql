WITH probes AS (
  SELECT probe_id, embedding::DOUBLE[] AS vector, sqrt(list_sum([x * x FOR x IN vector])) AS norm
  FROM search_probes
  WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
scored AS (
  SELECT probe_id, qid, list_dot_product(p.vector, q.vector) / (p.norm * q.norm) AS cosine
  FROM probes p JOIN usable_embeddings q ON p.norm * q.norm > 0)
SELECT probe_id, (row_number() OVER (PARTITION BY probe_id ORDER BY cosine DESC, qid))::INT AS place,
       qid, cosine
FROM scored
QUALIFY place <= 10
