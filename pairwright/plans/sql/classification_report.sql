WITH classes AS (
  SELECT run_name, epoch_no, stage, class::VARCHAR AS entry,
         count(*) FILTER (is_duplicate = class) AS support,
         coalesce(avg(hit) FILTER (prediction = class), 0) AS precision,
         coalesce(avg(hit) FILTER (is_duplicate = class), 0) AS recall,
         coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
  FROM (SELECT *, (is_duplicate = prediction)::INT AS hit, unnest([0, 1]) AS class FROM decode_logits)
  GROUP BY run_name, epoch_no, stage, class
  HAVING bool_or(class IN (is_duplicate, prediction)))
SELECT * FROM classes
UNION ALL
SELECT run_name, epoch_no, stage, average, sum(support)::BIGINT,
       weighted_avg(precision, weight), weighted_avg(recall, weight), weighted_avg(f1, weight)
FROM (SELECT *, unnest(['macro', 'weighted']) AS average, unnest([1, support]) AS weight FROM classes)
GROUP BY run_name, epoch_no, stage, average
