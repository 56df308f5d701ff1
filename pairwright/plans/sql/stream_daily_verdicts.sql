WITH judged AS (
  SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_date,
         CASE WHEN coalesce(question1, '') = '' OR coalesce(question2, '') = '' THEN 'rejected'
              WHEN a.qid IS NULL OR b.qid IS NULL THEN 'unscored'
              WHEN list_dot_product(a.vector, b.vector) / nullif(a.norm * b.norm, 0) >= 0.5
                THEN 'duplicate'
              ELSE 'different' END AS outcome
  FROM (SELECT DISTINCT * FROM pair_requests)
  LEFT JOIN usable_embeddings a ON a.qid = qid1
  LEFT JOIN usable_embeddings b ON b.qid = qid2)
SELECT request_date, count(*) AS n_requests,
       count(*) FILTER (outcome = 'rejected') AS n_rejected,
       count(*) FILTER (outcome = 'unscored') AS n_unscored,
       count(*) FILTER (outcome = 'duplicate') AS n_duplicate,
       count(*) FILTER (outcome = 'different') AS n_different
FROM judged
GROUP BY request_date
