"""Laws of the image training jobs: exact counts, what is kept, and quality on test images."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import models
from tessera.plans.images import valid_images
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def short_rounds():
    """Fewer rounds than in production; every rule of a round stays."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "SCRATCH_POLICY", models.RoundPolicy(max_rounds=4, solver="l-bfgs", iterations_per_round=10))
        yield


def test_scratch_model_counts_and_quality(spark, sf001, short_rounds):
    row = models.image_classifier_training(spark, sf001).first()
    counts = {r["split"]: r["count"] for r in valid_images(spark, sf001).groupBy("split").count().collect()}
    assert (row.n_train + row.n_val, row.n_test) == (counts["train"], counts["test"])
    assert abs(row.n_val - 0.2 * counts["train"]) <= 10  # one image of rounding a class
    assert 1 <= row.best_round <= 4
    assert row.test_accuracy >= 0.3 and 0 <= row.test_loss < np.log(10)
    out = models.job_dir(spark, "image_classifier_training", sf001)
    history = spark.read.parquet(f"{out}/history").orderBy("round").collect()
    accuracy = [r.val_accuracy for r in history]
    assert [r.round for r in history if r.is_best] == [row.best_round] == [accuracy.index(max(accuracy)) + 1]


def test_both_image_models_are_compared_on_all_test_images(spark, sf001, short_rounds):
    rows = {r.model: r for r in models.image_model_comparison(spark, sf001).collect()}
    n_test = valid_images(spark, sf001).where(F.col("split") == "test").count()
    assert {name: r.n_test for name, r in rows.items()} == {"scratch": n_test, "transfer": n_test}
    assert all(r.test_accuracy >= 0.3 and r.test_loss >= 0 for r in rows.values())
