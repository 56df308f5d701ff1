WITH classes AS (
  SELECT class::VARCHAR AS entry,
         count(*) FILTER (is_duplicate = class) AS support,
         count(*) FILTER (is_duplicate = class AND prediction = 0) AS n_predicted_0,
         count(*) FILTER (is_duplicate = class AND prediction = 1) AS n_predicted_1,
         coalesce(avg(hit) FILTER (prediction = class), 0) AS precision,
         coalesce(avg(hit) FILTER (is_duplicate = class), 0) AS recall,
         coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
         avg(hit) AS accuracy
  FROM (SELECT *, (is_duplicate = prediction)::INT AS hit, unnest([0, 1]) AS class
        FROM pair_cosine WHERE is_duplicate IN (0, 1))
  GROUP BY class
  HAVING bool_or(class IN (is_duplicate, prediction)))
SELECT * FROM classes
UNION ALL
SELECT average, sum(support)::BIGINT, sum(n_predicted_0)::BIGINT, sum(n_predicted_1)::BIGINT,
       weighted_avg(precision, weight), weighted_avg(recall, weight), weighted_avg(f1, weight),
       any_value(accuracy)
FROM (SELECT *, unnest(['macro', 'weighted']) AS average, unnest([1, support]) AS weight FROM classes)
GROUP BY average
