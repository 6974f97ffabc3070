"""Evaluation metrics on small prediction tables built here."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics as M

LABELS = [1, 1, 0, 1, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.5, 0.3, 0.1]


@pytest.fixture
def scored(spark):
    rows = [("m", i, y, s) for i, (y, s) in enumerate(zip(LABELS, SCORES))]
    df = spark.createDataFrame(rows, "model string, id int, label int, score double")
    return df.withColumn("pred", (F.col("score") > 0.5).cast("int"))


def test_binary_metrics_example(scored):
    r = M.binary_metrics(scored, ["model"]).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 1, 2)
    for v in (r.accuracy, r.precision, r.recall, r.f1):
        assert v == pytest.approx(2 / 3)


def test_binary_log_loss_example(scored):
    assert M.binary_log_loss(scored, ["model"]).first().log_loss == pytest.approx(0.515521, abs=1e-6)


def test_roc_curve_and_auc_example(scored):
    pts = sorted((r.fp, r.tp) for r in M.roc_curve(scored, ["model"]).collect())
    assert pts == [(0, 0), (0, 1), (1, 2), (1, 3), (2, 3), (3, 3)]
    assert M.roc_auc(scored, ["model"]).first().auc == pytest.approx(0.833333, abs=1e-6)


def test_roc_of_many_distinct_scores(spark):
    """Two models whose scores spread over several ranges, against counts made row by row."""
    rows = [(m, (i * 7 + len(m)) % 3 % 2, (i * 37 % 1009) / 1009) for m in ("a", "bb") for i in range(1200)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    curve, auc = M.roc_curve(df, ["model"]).collect(), {r.model: r.auc for r in M.roc_auc(df, ["model"]).collect()}
    for model in ("a", "bb"):
        pos = [s for m, y, s in rows if m == model and y == 1]
        neg = [s for m, y, s in rows if m == model and y == 0]
        got = {r.threshold: (r.tp, r.fp) for r in curve if r.model == model}
        assert got == {None: (0, 0), **{t: (sum(s >= t for s in pos), sum(s >= t for s in neg))
                                        for t in {*pos, *neg}}}
        wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        assert auc[model] == pytest.approx(wins / len(pos) / len(neg))


def test_trapezoid_area_equals_rank_formula(scored):
    pts = sorted(((r.fpr, r.tpr) for r in M.roc_curve(scored, ["model"]).collect()))
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(M.roc_auc(scored, ["model"]).first().auc)


def test_binned_auc_close_to_exact(scored):
    approx = M.roc_auc_binned(scored, ["model"]).first().approx_auc
    assert abs(approx - 0.833333) <= 0.01


def test_threshold_sweep_law(scored):
    rows = M.threshold_sweep(scored, ["model"]).collect()
    assert len(rows) == 19
    assert len({r.tp + r.fn for r in rows}) == 1
    at_half = [r for r in rows if r.threshold == 0.5][0]
    assert (at_half.tp, at_half.fp) == (2, 1)


def test_multiclass_example(spark):
    probs = [[.7, .2, .1], [.4, .4, .2], [.1, .8, .1], [.5, .3, .2], [.2, .5, .3]]
    labels = [0, 1, 1, 0, 2]
    rows = [("m", y, p, max(range(3), key=lambda k: (p[k], -k))) for y, p in zip(labels, probs)]
    df = spark.createDataFrame(rows, "model string, true_label int, probs array<double>, pred_label int")
    r = M.multiclass_evaluation(df, ["model"]).first()
    assert r.accuracy == pytest.approx(0.6)
    assert r.cross_entropy == pytest.approx(0.678646, abs=1e-6)


def test_confusion_and_report_example(spark):
    labels, preds = [0, 1, 1, 0, 2], [0, 0, 1, 0, 1]
    df = spark.createDataFrame([("m", y, p) for y, p in zip(labels, preds)],
                               "model string, true_label int, pred_label int")
    matrix = M.confusion_matrix(df, ["model"], 3)
    cells = {(r.true_label, r.pred_label): r.n for r in matrix.collect()}
    assert [[cells[(t, p)] for p in range(3)] for t in range(3)] == [[2, 0, 0], [1, 1, 0], [0, 1, 0]]
    report = {r.row_name: r for r in M.classification_report(matrix, ["model"]).collect()}
    assert report["0"].precision == pytest.approx(2 / 3)
    assert report["1"].recall == pytest.approx(0.5)
    assert report["2"].f1 == 0
    assert report["macro avg"].f1 == pytest.approx(0.4333, abs=1e-4)
    assert report["weighted avg"].f1 == pytest.approx(0.52)
    assert report["accuracy"].f1 == pytest.approx(0.6) and report["accuracy"].precision is None
    assert not any(math.isnan(r.f1) for r in report.values())
