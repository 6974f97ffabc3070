"""Jobs over per-epoch training logs: cleaning, histories, curves and early stopping.

Every window here is partitioned by run (or run and phase), so each window
task holds one run's few dozen epochs; the number of runs can grow without
any task growing with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import job_dir
from tessera.sources.tables import read_table

LOG_KEY = ["run_id", "phase", "epoch"]
LOG_COLUMNS = ["run_id", "phase", "epoch", "model", "loss", "accuracy", "val_loss",
               "val_accuracy", "lr", "logged_at"]
METRICS = ("loss", "accuracy", "val_loss", "val_accuracy")

# Early-stopping patience (epochs without a higher validation accuracy) of
# each model family, as configured by its training script.
PATIENCE = {
    "custom_cnn": 10,
    "objects_transfer": 8,
    "car_transfer": 3,
    "simple_rnn": 3,
    "lstm": 3,
    "bilstm": 3,
}


def latest_log_rows(logs: DataFrame) -> DataFrame:
    """One row per (run_id, phase, epoch): the entry with the greatest ``logged_at``.

    A ``max`` over a struct led by ``logged_at`` is an ordinary aggregate, so
    each task pre-reduces its rows before the shuffle. Rows equal in the key
    and ``logged_at`` are copies, so the choice among them does not matter.
    """
    rest = [c for c in LOG_COLUMNS if c not in LOG_KEY]
    latest = logs.groupBy(*LOG_KEY).agg(
        F.max(F.struct("logged_at", *[c for c in rest if c != "logged_at"])).alias("_row"))
    return latest.select(*LOG_KEY, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*LOG_COLUMNS)


def train_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the training logs and write the cleaned table."""
    cleaned = latest_log_rows(read_table(spark, data_dir, "train_logs"))
    out = f"{job_dir(spark, 'train_log_ingest', data_dir)}/train_logs"
    cleaned.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*LOG_COLUMNS)


def concat_phases(logs: DataFrame) -> DataFrame:
    """Number each run's epochs 1, 2, ... across phases and mark the last phase-1 epoch."""
    run = Window.partitionBy("run_id")
    ordered = run.orderBy("phase", "epoch")
    last_phase1 = F.max(F.when(F.col("phase") == 1, F.col("epoch"))).over(run)
    has_phase2 = F.max((F.col("phase") == 2).cast("int")).over(run) == 1
    return logs.select(
        "run_id", "phase", "epoch", "model",
        F.row_number().over(ordered).cast("int").alias("global_epoch"),
        "loss", "accuracy", "val_loss", "val_accuracy", "lr",
        ((F.col("phase") == 1) & (F.col("epoch") == last_phase1) & has_phase2).alias("phase1_last"))


def history_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's phases joined into one history with continuous epoch numbers."""
    return concat_phases(latest_log_rows(read_table(spark, data_dir, "train_logs")))


def curves(history: DataFrame) -> DataFrame:
    """Long-form metrics per run and epoch with the run's best epoch flagged."""
    best_order = Window.partitionBy("run_id").orderBy(
        F.col("val_accuracy").desc_nulls_last(), F.col("global_epoch"))
    flagged = history.withColumn(
        "is_best", F.when(F.col("val_accuracy").isNull(), F.lit(False))
        .otherwise(F.row_number().over(best_order) == 1))
    long = flagged.select("run_id", "global_epoch", "model", "is_best", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS
    ])).alias("_m"))
    return long.select("run_id", "global_epoch", F.col("_m.metric").alias("metric"), "model",
                       F.col("_m.value").alias("value"), "is_best")


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table behind the training charts: one row per run, epoch and metric."""
    return curves(history_concat(spark, data_dir))


def replay_early_stopping(logs: DataFrame, patience: dict[str, int] = PATIENCE) -> DataFrame:
    """Per (run_id, phase): best epoch and the epoch where early stopping would stop.

    An epoch improves when its validation accuracy beats every earlier one of
    the phase. The stop epoch is the first one closing ``patience`` epochs in
    a row without improvement; the best epoch is the last improving epoch up
    to the stop (improving values only rise, so it holds the highest value).
    """
    pat = F.create_map(*[v for k, p in sorted(patience.items()) for v in (F.lit(k), F.lit(p))])
    phase = Window.partitionBy("run_id", "phase").orderBy("epoch")
    earlier = phase.rowsBetween(Window.unboundedPreceding, -1)
    upto = phase.rowsBetween(Window.unboundedPreceding, 0)
    va = F.col("val_accuracy")
    steps = (logs.withColumn("patience", F.element_at(pat, F.col("model")))
             .withColumn("_pos", F.row_number().over(phase))
             .withColumn("_best_before", F.max(va).over(earlier))
             .withColumn("_improves", va.isNotNull() & (F.col("_best_before").isNull()
                                                        | (va > F.col("_best_before"))))
             .withColumn("_last_improving_pos",
                         F.max(F.when(F.col("_improves"), F.col("_pos"))).over(upto))
             .withColumn("_streak", F.col("_pos") - F.coalesce(F.col("_last_improving_pos"), F.lit(0))))
    whole = Window.partitionBy("run_id", "phase")
    stop = F.min(F.when(F.col("_streak") == F.col("patience"), F.col("epoch"))).over(whole)
    bound = F.coalesce(F.col("_stop"), F.max("epoch").over(whole))
    in_run = F.col("_improves") & (F.col("epoch") <= F.col("_bound"))
    per_phase = (steps.withColumn("_stop", stop)
                 .withColumn("_bound", bound)
                 .groupBy("run_id", "phase").agg(
                     F.first("model").alias("model"),
                     F.first("patience").alias("patience"),
                     F.count(F.lit(1)).alias("epochs_logged"),
                     F.min("_stop").alias("stop_epoch"),
                     F.max(F.when(in_run, F.struct("epoch", "val_accuracy"))).alias("_best")))
    return (per_phase
            .select("run_id", "phase", "model", F.col("patience").cast("int"),
                    F.col("epochs_logged").cast("int"),
                    F.col("_best.epoch").cast("int").alias("best_epoch"),
                    F.col("_best.val_accuracy").alias("best_val_accuracy"),
                    F.col("stop_epoch").cast("int")))


def early_stopping_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the early-stopping rule over every logged run and phase."""
    return replay_early_stopping(latest_log_rows(read_table(spark, data_dir, "train_logs")))
