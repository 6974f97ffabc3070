-- The latest entry of every run, phase and epoch.
SELECT run_id, phase, epoch,
       arg_max(model, logged_at) AS model, arg_max(loss, logged_at) AS loss,
       arg_max(accuracy, logged_at) AS accuracy, arg_max(val_loss, logged_at) AS val_loss,
       arg_max(val_accuracy, logged_at) AS val_accuracy, arg_max(lr, logged_at) AS lr,
       max(logged_at) AS logged_at
FROM train_logs GROUP BY run_id, phase, epoch
