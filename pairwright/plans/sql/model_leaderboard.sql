SELECT run_name,
       (row_number() OVER (ORDER BY round(f1_macro, 9) DESC NULLS LAST, run_name))::INT AS place,
       epoch_no, validation_loss, coalesce(n, 0) AS n_test, accuracy, f1_macro, auc
FROM best_checkpoints LEFT JOIN evaluate_checkpoints USING (run_name, epoch_no)
WHERE is_best
