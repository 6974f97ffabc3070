-- Best epoch and the epoch where the early-stopping rule stops, per run and phase.
WITH l AS (
  SELECT run_id, phase, epoch, arg_max(model, logged_at) AS model, arg_max(val_accuracy, logged_at) AS va
  FROM train_logs GROUP BY run_id, phase, epoch),
p AS (SELECT *, CASE model WHEN 'custom_cnn' THEN 10 WHEN 'objects_transfer' THEN 8 ELSE 3 END AS patience,
             row_number() OVER w AS pos,
             max(va) OVER (PARTITION BY run_id, phase ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM l WINDOW w AS (PARTITION BY run_id, phase ORDER BY epoch)),
i AS (SELECT *, va IS NOT NULL AND (before IS NULL OR va > before) AS improves FROM p),
s AS (SELECT *, pos - coalesce(max(CASE WHEN improves THEN pos END)
                   OVER (PARTITION BY run_id, phase ORDER BY epoch ROWS UNBOUNDED PRECEDING), 0) AS streak FROM i),
g AS (SELECT run_id, phase, any_value(model) AS model, any_value(patience) AS patience, count(*) AS epochs_logged,
             max(epoch) AS last_epoch, min(epoch) FILTER (WHERE streak = patience) AS stop_epoch
      FROM s GROUP BY run_id, phase),
b AS (SELECT s.run_id, s.phase, arg_max(s.epoch, s.epoch) AS best_epoch, arg_max(s.va, s.epoch) AS best_val_accuracy
      FROM s JOIN g USING (run_id, phase)
      WHERE s.improves AND s.epoch <= coalesce(g.stop_epoch, g.last_epoch) GROUP BY s.run_id, s.phase)
SELECT g.run_id, g.phase, g.model, g.patience::INTEGER AS patience, g.epochs_logged::INTEGER AS epochs_logged,
       b.best_epoch::INTEGER AS best_epoch, b.best_val_accuracy, g.stop_epoch::INTEGER AS stop_epoch
FROM g LEFT JOIN b USING (run_id, phase)
