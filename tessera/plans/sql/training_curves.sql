-- Long-form metrics per run and epoch with the run's best epoch flagged.
WITH h AS (@history_concat),
b AS (SELECT *, CASE WHEN val_accuracy IS NULL THEN false
                     ELSE row_number() OVER (PARTITION BY run_id ORDER BY val_accuracy DESC NULLS LAST, global_epoch) = 1 END AS is_best
      FROM h)
SELECT run_id, global_epoch, m.metric, model,
       CASE m.metric WHEN 'loss' THEN loss WHEN 'accuracy' THEN accuracy WHEN 'val_loss' THEN val_loss
                     ELSE val_accuracy END AS value, is_best
FROM b, (VALUES ('loss'), ('accuracy'), ('val_loss'), ('val_accuracy')) m(metric)
