SELECT run_name, epoch_no, stage,
       count(*) FILTER (is_duplicate = 0 AND prediction = 0) AS tn,
       count(*) FILTER (is_duplicate = 0 AND prediction = 1) AS fp,
       count(*) FILTER (is_duplicate = 1 AND prediction = 0) AS fn,
       count(*) FILTER (is_duplicate = 1 AND prediction = 1) AS tp,
       (tn + tp) / count(*) AS accuracy
FROM decode_logits
GROUP BY run_name, epoch_no, stage
