"""Model evaluation metrics over prediction tables, grouped by model.

Every metric takes a ``by`` list of grouping columns (usually ``["model"]``),
so several models are evaluated in one pass. Zero denominators give 0, and
probabilities are clipped to [1e-7, 1 - 1e-7] before taking logarithms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.decisions import clipped
from tessera.session import cut_lineage


def safe_div(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def f1(precision: Column, recall: Column) -> Column:
    return safe_div(2 * precision * recall, precision + recall)


def confusion_counts(df: DataFrame, by: list[str], label: str = "label", pred: str = "pred") -> DataFrame:
    """``by + (tp, fp, fn, tn)`` for a binary task, positive class 1."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to tp/fp/fn/tn counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (counts.withColumn("accuracy", safe_div(tp + tn, tp + fp + fn + tn))
            .withColumn("precision", safe_div(tp, tp + fp))
            .withColumn("recall", safe_div(tp, tp + fn))
            .withColumn("f1", f1(F.col("precision"), F.col("recall"))))


def binary_metrics(df: DataFrame, by: list[str], label: str = "label", pred: str = "pred") -> DataFrame:
    return with_rates(confusion_counts(df, by, label, pred))


def binary_log_loss(df: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    p = clipped(F.col(score))
    y = F.col(label)
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def multiclass_evaluation(df: DataFrame, by: list[str], label: str = "true_label",
                          pred: str = "pred_label", probs: str = "probs") -> DataFrame:
    """Accuracy and mean categorical cross-entropy."""
    q = clipped(F.get(F.col(probs), F.col(label)))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(pred) == F.col(label)).cast("double")).alias("accuracy"),
        F.avg(-F.log(q)).alias("cross_entropy"))


def _score_counts(df: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score (the only rows that get sorted)."""
    return df.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
        F.count(F.lit(1)).alias("_rows"))


def _running_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Add ``tp`` and ``fp``: positives and negatives at or above each score, and totals ``_P`` and ``_N``.

    Unrounded scores are nearly all distinct, so the count table is cut into
    score ranges that are summed by separate tasks; the totals of the ranges
    above (one row per range) are then added.
    """
    ranged = cut_lineage(counts.repartitionByRange(*by, F.col("threshold").desc())
                         .withColumn("_range", F.spark_partition_id()))
    above = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = (ranged.groupBy(*by, "_range").agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
               .select(*by, "_range", F.coalesce(F.sum("_p").over(above), F.lit(0)).alias("_tp"),
                       F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_fp"),
                       F.sum("_p").over(whole).alias("_P"), F.sum("_n").over(whole).alias("_N")))
    local = (Window.partitionBy(*by, "_range").orderBy(F.col("threshold").desc())
             .rowsBetween(Window.unboundedPreceding, 0))
    return (ranged.withColumn("tp", F.sum("_pos").over(local)).withColumn("fp", F.sum("_neg").over(local))
            .join(offsets, [*by, "_range"])
            .withColumn("tp", F.col("tp") + F.col("_tp")).withColumn("fp", F.col("fp") + F.col("_fp"))
            .drop("_range", "_tp", "_fp"))


def roc_curve(df: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """``by + (threshold, fp, tp, fpr, tpr)``: one point per distinct score plus the origin.

    A row counts as positive at threshold s when its score is >= s. Only the
    per-score count table is sorted, never the scored rows themselves.
    """
    points = _running_counts(_score_counts(df, by, label, score), by).select(
        *by, F.col("threshold").cast("double").alias("threshold"), "fp", "tp", "_P", "_N")
    zero = F.lit(0).cast("long")
    origins = points.groupBy(*by).agg(F.lit(None).cast("double").alias("threshold"), zero.alias("fp"),
                                      zero.alias("tp"), F.max("_P").alias("_P"), F.max("_N").alias("_N"))
    return origins.unionByName(points).select(*by, "threshold", "fp", "tp",
                                              safe_div(F.col("fp"), F.col("_N")).alias("fpr"),
                                              safe_div(F.col("tp"), F.col("_P")).alias("tpr"))


def _auc(points: DataFrame, by: list[str]) -> DataFrame:
    """``by + (n, n_pos, n_neg, auc)`` from per-score counts with ``tp``, the positives at or above each score."""
    wins = F.col("_neg").cast("double") * (F.col("tp") - F.col("_pos") / 2.0)
    return (points.groupBy(*by)
            .agg(F.sum("_rows").alias("n"), F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                 F.sum(wins).alias("_wins"))
            .select(*by, "n", "n_pos", "n_neg",
                    safe_div(F.col("_wins"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc")))


def roc_auc(df: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """``by + (n_pos, n_neg, auc)``: exact area under the ROC curve.

    Equal to the chance that a random positive outscores a random negative,
    ties counting half; computed from the per-score count table.
    """
    return _auc(_running_counts(_score_counts(df, by, label, score), by), by).drop("n")


def roc_auc_binned(df: DataFrame, by: list[str], label: str = "label", score: str = "score",
                   bins: int = 10_000) -> DataFrame:
    """``by + (n, approx_auc)`` from fixed-width score bins, for tables too large to sort.

    Pairs falling in the same bin count half, so the error is at most half
    the share of positive-negative pairs that share a bin. Only ``bins`` rows
    per group are ever sorted, and the row count comes from the same pass.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    binned = df.withColumn(score, b.cast("double"))
    above = (Window.partitionBy(*by).orderBy(F.col("threshold").desc())
             .rowsBetween(Window.unboundedPreceding, 0))
    auc = _auc(_score_counts(binned, by, label, score).withColumn("tp", F.sum("_pos").over(above)), by)
    return auc.select(*by, "n", F.col("auc").alias("approx_auc"))


SWEEP_THRESHOLDS = tuple(round(0.05 * k, 2) for k in range(1, 20))


def threshold_sweep(df: DataFrame, by: list[str], label: str = "label", score: str = "score",
                    thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Confusion counts and rates at each threshold (positive when score > t).

    Each row expands to the thresholds it exceeds, plus one marker (a null
    threshold) that counts every row, inside its own task; the partial
    aggregate shrinks that to one row per (group, threshold), so the rows
    are read once. Each group's counts (at most one per threshold) are then
    gathered into one small map and looked up at every threshold.
    """
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    marked = F.concat(F.array(F.lit(None).cast("double")), F.filter(ts, lambda t: F.col(score) > t))
    per_t = (df.select(*by, label, F.explode(marked).alias("threshold"))
             .groupBy(*by, "threshold")
             .agg(F.count_if(F.col(label) == 1).alias("tp"), F.count_if(F.col(label) == 0).alias("fp")))
    is_total = F.col("threshold").isNull()
    per_group = per_t.groupBy(*by).agg(
        F.max(F.when(is_total, F.col("tp"))).alias("_P"),
        F.max(F.when(is_total, F.col("fp"))).alias("_N"),
        F.map_from_entries(F.collect_list(F.when(~is_total, F.struct(
            "threshold", F.struct("tp", "fp"))))).alias("_above"))
    grid = per_group.select(*by, "_P", "_N", "_above", F.explode(ts).alias("threshold"))
    hit = F.element_at(F.col("_above"), F.col("threshold"))
    tp = F.coalesce(hit["tp"], F.lit(0)).cast("long")
    fp = F.coalesce(hit["fp"], F.lit(0)).cast("long")
    counts = grid.select(*by, "threshold", tp.alias("tp"), fp.alias("fp"),
                         (F.col("_P") - tp).alias("fn"), (F.col("_N") - fp).alias("tn"))
    return with_rates(counts).drop("accuracy")


def confusion_matrix(df: DataFrame, by: list[str], num_classes: int, label: str = "true_label",
                     pred: str = "pred_label") -> DataFrame:
    """``by + (true_label, pred_label, n)`` for every label pair, zeros included.

    The predictions are read once, into counts per label pair. The first
    count row of each group also expands into that group's full grid of
    zero counts, and one sum merges the grid with the counts; pairs outside
    the grid (such as a null label) are left out.
    """
    counts = df.groupBy(*by, F.col(label).alias("true_label"), F.col(pred).alias("pred_label")) \
               .agg(F.count(F.lit(1)).alias("n"))
    labels = F.sequence(F.lit(0), F.lit(num_classes - 1))
    zeros = F.flatten(F.transform(labels, lambda t: F.transform(labels, lambda p: F.struct(
        t.cast("int").alias("t"), p.cast("int").alias("p"), F.lit(0).cast("long").alias("n")))))
    own = F.array(F.struct(F.col("true_label").cast("int").alias("t"), F.col("pred_label").cast("int").alias("p"),
                           F.col("n").cast("long").alias("n")))
    first = F.row_number().over(Window.partitionBy(*by).orderBy("true_label", "pred_label")) == 1
    cells = counts.withColumn("_first", first).select(
        *by, F.explode(F.when(F.col("_first"), F.concat(own, zeros)).otherwise(own)).alias("_c"))
    in_grid = F.col("_c.t").between(0, num_classes - 1) & F.col("_c.p").between(0, num_classes - 1)
    return (cells.where(in_grid)
            .groupBy(*by, F.col("_c.t").alias("true_label"), F.col("_c.p").alias("pred_label"))
            .agg(F.sum("_c.n").cast("long").alias("n")))


def classification_report(matrix: DataFrame, by: list[str]) -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and weighted rows.

    The report reads the matrix several times; the matrix has one row per
    group and label pair, so it is materialized once in the checkpoint
    folder and every branch reads that small table.
    """
    matrix = cut_lineage(matrix)
    correct = F.sum(F.when(F.col("true_label") == F.col("pred_label"), F.col("n")).otherwise(0))
    support = (matrix.groupBy(*by, F.col("true_label").alias("label"))
               .agg(F.sum("n").alias("support"), correct.alias("correct")))
    predicted = (matrix.groupBy(*by, F.col("pred_label").alias("label"))
                 .agg(F.sum("n").alias("predicted")))
    per_class = (support.join(predicted, [*by, "label"])
                 .withColumn("precision", safe_div(F.col("correct"), F.col("predicted")))
                 .withColumn("recall", safe_div(F.col("correct"), F.col("support")))
                 .withColumn("f1", f1(F.col("precision"), F.col("recall"))))
    rows = per_class.select(*by, F.col("label").cast("string").alias("row_name"), "precision",
                            "recall", "f1", F.col("support").cast("long"))
    summary = per_class.groupBy(*by).agg(
        F.sum("support").alias("_total"), F.sum("correct").alias("_correct"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"))
    total = F.col("_total")
    accuracy = summary.select(*by, F.lit("accuracy").alias("row_name"),
                              F.lit(None).cast("double").alias("precision"),
                              F.lit(None).cast("double").alias("recall"),
                              safe_div(F.col("_correct"), total).alias("f1"),
                              total.cast("long").alias("support"))
    macro = summary.select(*by, F.lit("macro avg").alias("row_name"), F.col("_mp").alias("precision"),
                           F.col("_mr").alias("recall"), F.col("_mf").alias("f1"),
                           total.cast("long").alias("support"))
    weighted = summary.select(*by, F.lit("weighted avg").alias("row_name"),
                              safe_div(F.col("_wp"), total).alias("precision"),
                              safe_div(F.col("_wr"), total).alias("recall"),
                              safe_div(F.col("_wf"), total).alias("f1"),
                              total.cast("long").alias("support"))
    return rows.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def most_confused(matrix: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """The ``k`` largest off-diagonal cells per group, ties by true then predicted label."""
    mistakes = matrix.where((F.col("true_label") != F.col("pred_label")) & (F.col("n") > 0))
    order = Window.partitionBy(*by).orderBy(F.col("n").desc(), "true_label", "pred_label")
    return (mistakes.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k))
