"""Row counts far beyond 32 bits, and plans that leave payloads out of the shuffles."""

import pytest

from tessera.operators.metrics import _auc, _running_counts
from tessera.operators.sampling import class_quotas
from tessera.plans import images, reviews, uploads
from tessera.sources.reviews import ingest_reviews, write_review_tables


def test_quotas_of_huge_classes(spark):
    counts = spark.createDataFrame([(0, 5 * 10 ** 10), (1, 5 * 10 ** 10 + 1)], "label int, n_label long")
    got = {r.label: r.quota for r in class_quotas(counts, "label", 0.2, counts).collect()}
    assert got == {0: 10 ** 10, 1: 10 ** 10 + 1}


def test_auc_of_huge_classes(spark):
    n = 4 * 10 ** 9
    counts = spark.createDataFrame([("m", 0.9, n, n, 0), ("m", 0.1, n, 0, n)],
                                   "model string, threshold double, _rows long, _pos long, _neg long")
    assert _auc(_running_counts(counts, ["model"]), ["model"]).first().auc == 1.0


@pytest.mark.parametrize("job, payload", [
    (uploads.upload_validation, "content"), (images.class_distribution, "image"), (reviews.stratified_split, "text")])
def test_payload_stays_out_of_shuffles(spark, sf001, job, payload):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        if "Aggregate" in line:
            assert f"first({payload}#" not in line


def test_ingest_where_every_review_is_bad(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, "train", None, 5, 1, None)],
                                 "review_id long, title_id long, split string, text string, rating int, label int, "
                                 "posted_at timestamp")
    out = write_review_tables(ingest_reviews(rows), str(tmp_path / "reviews"))
    assert [r.reason for r in out.collect()] == ["missing_text"]
