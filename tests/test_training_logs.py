"""Training-log cleaning, histories and the early-stopping replay on logs built here."""

import datetime as dt

from tessera.plans.training_logs import concat_phases, curves, latest_log_rows, replay_early_stopping

COLS = ("run_id long, model string, phase int, epoch int, loss double, accuracy double, "
        "val_loss double, val_accuracy double, lr double, logged_at timestamp")


def log(run, model, phase, epoch, va, minute):
    return (run, model, phase, epoch, 1.0, 0.5, 1.0, va, 0.001, dt.datetime(2026, 1, 1, 0, minute))


def test_early_stopping_example(spark):
    vals = [0.70, 0.80, 0.80, 0.79, 0.78]
    df = spark.createDataFrame([log(1, "lstm", 1, e + 1, v, e) for e, v in enumerate(vals)], COLS)
    r = replay_early_stopping(df).first()
    assert (r.patience, r.epochs_logged, r.best_epoch, r.best_val_accuracy, r.stop_epoch) == (3, 5, 2, 0.80, 5)


def test_no_stop_and_null_values(spark):
    vals = [None, 0.5, 0.6, None, 0.7]
    df = spark.createDataFrame([log(2, "custom_cnn", 1, e + 1, v, e) for e, v in enumerate(vals)], COLS)
    r = replay_early_stopping(df).first()
    assert (r.best_epoch, r.stop_epoch) == (5, None)


def test_latest_entry_wins_and_history_is_continuous(spark):
    rows = [log(3, "car_transfer", 1, 1, 0.5, 0), log(3, "car_transfer", 1, 2, 0.6, 1),
            log(3, "car_transfer", 1, 2, 0.9, 5),  # the resumed run logged epoch 2 again
            log(3, "car_transfer", 1, 2, 0.9, 5),  # an exact repeat
            log(3, "car_transfer", 2, 1, 0.7, 6)]
    cleaned = latest_log_rows(spark.createDataFrame(rows, COLS))
    assert cleaned.count() == 3
    hist = {(r.phase, r.epoch): r for r in concat_phases(cleaned).collect()}
    assert hist[(1, 2)].val_accuracy == 0.9
    assert [hist[k].global_epoch for k in sorted(hist)] == [1, 2, 3]
    assert [hist[k].phase1_last for k in sorted(hist)] == [False, True, False]
    long = curves(concat_phases(cleaned)).collect()
    assert len(long) == 12
    assert {r.global_epoch for r in long if r.is_best} == {2}
