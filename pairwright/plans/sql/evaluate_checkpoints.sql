-- The area under the curve comes from the duplicates' mean ranks (Mann and Whitney).
WITH ranked AS (
  SELECT *, rank() OVER checkpoint + (count(*) OVER (checkpoint RANGE CURRENT ROW) - 1) / 2 AS place
  FROM decode_logits
  WINDOW checkpoint AS (PARTITION BY run_name, epoch_no, stage ORDER BY margin)),
areas AS (
  SELECT run_name, epoch_no, stage,
         (avg(place) FILTER (is_duplicate = 1) - (sum(is_duplicate) + 1) / 2)
           / nullif(sum(1 - is_duplicate), 0) AS auc,
         avg(is_duplicate) * avg(prediction) + avg(1 - is_duplicate) * avg(1 - prediction) AS chance
  FROM ranked
  GROUP BY run_name, epoch_no, stage)
SELECT run_name, epoch_no, n, tn, fp, fn, tp, bce_loss AS loss, l.accuracy,
       list_avg([2 * hits / nullif(2 * hits + fp + fn, 0) FOR hits IN [tn, tp]]) AS f1_macro,
       l.accuracy AS f1_micro,
       (l.accuracy - chance) / nullif(1 - chance, 0) AS kappa,
       auc
FROM loss_curves l
JOIN stream_confusion_counts USING (run_name, epoch_no, stage)
JOIN areas USING (run_name, epoch_no, stage)
WHERE stage = 'test'
