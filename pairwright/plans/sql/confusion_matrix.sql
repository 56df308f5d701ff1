SELECT run_name, epoch_no, stage, actual AS is_duplicate, predicted AS prediction,
       count(*) FILTER (d.is_duplicate = actual AND d.prediction = predicted) AS n,
       n / nullif(count(*) FILTER (d.is_duplicate = actual), 0) AS class_share
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
      FROM decode_logits) d
GROUP BY run_name, epoch_no, stage, actual, predicted
