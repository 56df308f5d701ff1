SELECT run_name, epoch_no, stage, count(*) AS n,
       avg(loss) AS bce_loss,
       avg(-ln(least(greatest(exp(-loss), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
       avg((prediction = is_duplicate)::INT) AS accuracy
FROM (SELECT *, greatest(margin, 0) - is_duplicate * margin + ln(1 + exp(-abs(margin))) AS loss
      FROM decode_logits)
GROUP BY run_name, epoch_no, stage
