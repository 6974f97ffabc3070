"""Score document quality from pairwise preferences.

Every labelled good document is preferred to every labelled bad one. A
Bradley-Terry model learns from all of these pairs: the chance that one
document wins is the logistic of the difference of their scores, which are
linear in features of form (repetition, case, symbols, word lengths), not of
topic. The cut between good and bad lies at the score quantile that matches
the share of bad labels.

The pairs are never listed. What a pair adds depends on its two scores, so
each task sums its documents by score, and the driver pairs up the sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tessera.llm.hashing import hashed_words, run_hashes, text_slices
from tessera.llm.tables import stored

STEP = 0.125  # between the scores that documents are summed at; moves the chance of a pair by less than 0.0004
HIGHEST = 100.0  # scores beyond it, up or down, count as this one while learning
CUT = 0.7  # published score at the learned cut
GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\v\f", b".,;:'\"-()", b"!?",
          b"|/\\_<>[]{}", b"#$%&*+=@^~`"]
_GROUP = np.full(256, len(GROUPS), np.int64)
for _i, _chars in enumerate(GROUPS):
    _GROUP[list(_chars)] = _i


def form_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text that describe its form; all zero for null and empty texts."""
    words, ends = hashed_words(texts)
    triples = run_hashes(words, 3)
    out = np.zeros((len(texts), len(GROUPS) + 8))
    for i, text in enumerate(texts.cast(pa.large_binary())):
        own = words[ends[i]:ends[i + 1]]
        if not len(own):
            continue
        data = np.frombuffer(text.as_buffer(), np.uint8)
        shares = np.bincount(_GROUP[data], minlength=len(GROUPS) + 1) / len(data)
        runs = triples[ends[i]:max(ends[i] + 1, ends[i + 1] - 2)]
        _, counts = np.unique(own, return_counts=True)
        out[i, :len(shares)] = np.sqrt(shares)
        out[i, len(shares):] = (np.log1p(len(own)), np.log(len(data) / len(own)), len(counts) / len(own),
                                counts.max() / len(own), (own[1:] == own[:-1]).mean() if len(own) > 1 else 0,
                                len(np.unique(runs)) / max(1, len(runs)), np.log(len(counts)) / np.log(len(own) + 1))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Linear scores; ``weights`` belong to standardised features and ``cut`` is the learned threshold."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        strength = ((features - self.mean) / self.scale) @ self.weights - self.cut + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(strength, -500, 500)))


def _sums_by_score(mean: np.ndarray, scale: np.ndarray, weights: np.ndarray):
    """Sums of ``z zᵀ``, where z is 1 and the standardised features, per kind and score.

    A document between two steps of the score counts at both, by its distance.
    """
    def sums(batches):
        total = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = (np.asarray(batch["features"].flatten()).reshape(batch.num_rows, -1) - mean) / scale
            z = np.column_stack([np.ones(len(rows)), rows])
            place = np.clip(rows @ weights, -HIGHEST, HIGHEST) / STEP
            low = np.floor(place).astype(np.int64)
            kind = np.asarray(batch["good"].cast(pa.int64()))
            for step, share in ((low, low + 1 - place), (low + 1, place - low)):
                order = np.lexsort((step, kind))
                ends = np.flatnonzero(np.diff(step[order]) | np.diff(kind[order])) + 1
                for own in np.split(order, ends):
                    key = int(kind[own[0]]), int(step[own[0]])
                    total[key] = total.get(key, 0) + (z[own] * share[own, None]).T @ z[own]
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in total]), pa.array([s for _, s in total]),
                 pa.array([m.ravel() for m in total.values()], pa.list_(pa.float64()))], ["kind", "step", "sums"])
    return sums


def _add_up(table: pa.Table) -> pa.Table:
    sums = np.sum([np.asarray(row.values) for row in table["sums"]], axis=0)
    return table.slice(0, 1).set_column(2, "sums", pa.array([sums], pa.list_(pa.float64())))


def _summed(rows: DataFrame, *model: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For bad and for good documents: the steps of the score and the sums there."""
    schema = "kind long, step long, sums array<double>"
    found = (rows.mapInArrow(_sums_by_score(*model), schema).groupBy("kind", "step").applyInArrow(_add_up, schema)
             .toPandas().sort_values(["kind", "step"]))
    width = len(model[0]) + 1
    return [(part.step.to_numpy() * STEP, np.array(part.sums.tolist()).reshape(-1, width, width))
            for part in (found[found.kind == kind] for kind in (0, 1))]


def fit_preferences(rows: DataFrame, penalty: float = 2.5e-5) -> QualityModel:
    """Fit scores so that good rows beat bad ones, over all pairs of ``rows`` (good, features).

    Without rows of both kinds nothing can be preferred, and the model scores
    every document 1.
    """
    width = len(GROUPS) + 8
    mean, scale, weights = np.zeros(width), np.ones(width), np.zeros(width)
    (_, bad), (_, good) = _summed(rows, mean, scale, weights)
    if not len(bad) or not len(good):
        return QualityModel(mean, scale, weights, -np.inf)
    both = bad.sum(0) + good.sum(0)
    n_bad, n_good = bad[:, 0, 0].sum(), good[:, 0, 0].sum()
    mean = np.round(both[0, 1:] / both[0, 0], 9)
    scale = np.round(np.sqrt(np.maximum(np.diag(both)[1:] / both[0, 0] - mean ** 2, 0)), 9) + 1e-6
    for _ in range(25):  # Newton's method on the penalised logistic loss
        (low, bad), (high, good) = _summed(rows, mean, scale, weights)
        lost = 1 / (1 + np.exp(high[:, None] - low))
        unsure = lost * (1 - lost)
        slope = (lost @ bad[:, 0, 0]) @ good[:, 0, 1:] - (good[:, 0, 0] @ lost) @ bad[:, 0, 1:]
        across = good[:, 0, 1:].T @ unsure @ bad[:, 0, 1:]
        curve = (np.tensordot(unsure @ bad[:, 0, 0], good[:, 1:, 1:], 1)
                 + np.tensordot(good[:, 0, 0] @ unsure, bad[:, 1:, 1:], 1) - across - across.T)
        pairs = n_bad * n_good
        step = np.linalg.solve(curve / pairs + penalty * np.eye(width), slope / pairs - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    weights = np.round(weights, 6)  # sums differ in their last digits with the partitioning

    def strengths(batches):
        for batch in batches:
            features = np.asarray(batch["features"].flatten()).reshape(batch.num_rows, width)
            yield pa.RecordBatch.from_arrays([pa.array(((features - mean) / scale) @ weights)], ["strength"])
    cut = rows.mapInArrow(strengths, "strength double").agg(
        F.percentile_approx("strength", float(n_bad / (n_bad + n_good)), 1_000_000)).first()[0]
    return QualityModel(mean, scale, weights, cut + 1e-9)  # the document at the cut is the last bad one


def _with_features(batches):
    for batch in text_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(list(form_features(batch["text"])), pa.list_(pa.float64()))], ["doc_id", "features"])


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all documents that ``labels`` (doc_id, quality) marks.

    Rows with a null quality or without a document are left out. Features are
    far smaller than texts, so they are what is joined and stored.
    """
    marked = (labels.where("quality is not null and doc_id is not null")
              .select("doc_id", (F.col("quality") == 1).alias("good")))
    docs = docs.select("doc_id", "text")
    schema = StructType([docs.schema["doc_id"], StructField("features", ArrayType(DoubleType()))])
    return fit_preferences(stored(docs.mapInArrow(_with_features, schema).join(marked, "doc_id").select("good", "features")))


def quality_of(text: str, model: QualityModel) -> Column:
    """Quality (0 to 1) of the texts in a column; null and empty ones are scored like any other."""
    @F.pandas_udf("double")
    def score(texts):
        texts = pa.array(texts, pa.large_string(), from_pandas=True)
        parts = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])])

        return pd.Series(np.concatenate([np.empty(0)] + [model.score(form_features(p["text"])) for p in parts]))
    return score(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the quality of ``text``, to documents; a column of that name is replaced."""
    return docs.withColumn("score", quality_of("text", model))


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all documents, never fitted on."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Quality score and decision of every document, learned from the labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return (score_quality(docs.select("doc_id", "text"), learn_quality(docs, labels))
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted")))
