WITH sizes AS (
  SELECT count(*) AS n, count(*) FILTER (is_duplicate = 1) AS d,
         (3 * n + 9) // 10 AS k,
         coalesce((2 * k * d + n) // nullif(2 * n, 0), 0) AS k_duplicate
  FROM question_sides
  WHERE side = 1 AND has_texts AND is_duplicate IN (0, 1))
SELECT *, n_pairs / nullif(sum(n_pairs) OVER (PARTITION BY split), 0) AS share
FROM (
  SELECT unnest(['train', 'train', 'test', 'test']) AS split,
         unnest([0, 1, 0, 1]) AS is_duplicate,
         unnest([n - d - (k - k_duplicate), d - k_duplicate, k - k_duplicate, k_duplicate]) AS n_pairs
  FROM sizes)
