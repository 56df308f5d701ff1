SELECT count(*) AS n,
       count(*) FILTER (is_duplicate = 1) AS n_duplicate,
       avg(cost) AS loss,
       avg(cost) FILTER (is_duplicate = 1) AS duplicate_loss,
       avg(cost) FILTER (is_duplicate = 0) AS non_duplicate_loss
FROM (
  SELECT is_duplicate, 1 - cosine AS d,
         0.5 * pow(CASE WHEN is_duplicate = 1 THEN d ELSE greatest(0, 0.8 - d) END, 2) AS cost
  FROM pair_cosine WHERE is_duplicate IN (0, 1))
