WITH latest AS (
  SELECT *, logits::DOUBLE[] AS z
  FROM model_logits
  QUALIFY row_number() OVER (
    PARTITION BY run_name, epoch_no, stage, pair_id ORDER BY logged_at DESC) = 1)
SELECT run_name, epoch_no, stage, pair_id, is_duplicate,
       CASE len(z) WHEN 1 THEN z[1] ELSE z[2] - z[1] END AS margin,
       1 / (1 + exp(-margin)) AS probability,
       (margin > 0 OR (margin = 0 AND len(z) = 1))::INT AS prediction
FROM latest
WHERE is_duplicate IN (0, 1) AND len(z) IN (1, 2) AND len([x FOR x IN z IF isfinite(x)]) = len(z)
