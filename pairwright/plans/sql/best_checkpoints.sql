-- Losses are compared at twelve decimals, beyond which only the order of summation shows.
SELECT run_name, epoch_no, bce_loss AS validation_loss,
       min(bce_loss) OVER run AS best_so_far,
       coalesce(round(bce_loss, 12) < min(round(bce_loss, 12))
         OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_saved,
       row_number() OVER (PARTITION BY run_name ORDER BY round(bce_loss, 12), epoch_no) = 1 AS is_best
FROM loss_curves
WHERE stage = 'validation'
WINDOW run AS (PARTITION BY run_name ORDER BY epoch_no)
