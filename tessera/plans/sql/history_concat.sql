-- Each run's phases as one history with continuous epoch numbers.
WITH l AS (
  SELECT run_id, phase, epoch, arg_max(model, logged_at) AS model, arg_max(loss, logged_at) AS loss,
         arg_max(accuracy, logged_at) AS accuracy, arg_max(val_loss, logged_at) AS val_loss,
         arg_max(val_accuracy, logged_at) AS val_accuracy, arg_max(lr, logged_at) AS lr
  FROM train_logs GROUP BY run_id, phase, epoch)
SELECT run_id, phase, epoch, model,
       (row_number() OVER (PARTITION BY run_id ORDER BY phase, epoch))::INTEGER AS global_epoch,
       loss, accuracy, val_loss, val_accuracy, lr,
       coalesce(phase = 1 AND epoch = max(epoch) FILTER (WHERE phase = 1) OVER (PARTITION BY run_id)
                AND max(phase) OVER (PARTITION BY run_id) >= 2, false) AS phase1_last
FROM l
