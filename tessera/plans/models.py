"""Model jobs: text and image classifiers trained, saved, reloaded and compared.

The models are MLlib estimators (logistic regression and multilayer
perceptrons) over features built by Spark: hashed words and word pairs,
mean word vectors, raw pixels, or the pooled outputs of a frozen image
backbone. They serve three tasks: binary sentiment, ten object classes and car
classes. Training data stays distributed; only weight vectors and per-round
scalars reach the driver.
"""

from __future__ import annotations


import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tessera.functions.decisions import argmax, binary_confidence, binary_pred, sentiment_name, top_k_pct
from tessera.functions.pictures import picture_sizes
from tessera.operators import metrics as M
from tessera.operators.corpus import preprocess
from tessera.operators.embeddings import mean_embeddings
from tessera.operators.features import extract_features, resized_features
from tessera.operators.pixels import bytes_to_unit_floats
from tessera.operators.sampling import stratified_split
from tessera.operators.term_model import (fit_term_vectors, fit_terms, hashed_terms, load_terms, save_terms,
                                          term_score)
from tessera.operators.training import (RoundPolicy, fit_in_rounds, history_frame, load_with_classes,
                                        model_exists, probabilities, save_with_classes)
from tessera.operators.vocabulary import (cap_ids, decode_sequences, encode_sequences, fit_vocabulary,
                                          word_index_table)
from tessera.operators.word_vectors import learn_word_vectors
from tessera.functions.text import pad_sequence
from tessera.plans.common import lemmatizer, ok_reviews_of, processed_reviews
from tessera.plans.evaluation import class_name_literal, object_classes
from tessera.plans.image_scoring import backbone
from tessera.plans.images import (SEED, augment, index_classes, photo_files_listing, photo_listing, read_photo_folder,
                                  scan_photos, stored_pixels, valid_images)
from tessera.session import cut_lineage, job_dir
from tessera.sources.images import IMAGE_CHANNELS, IMAGE_HEIGHT, IMAGE_WIDTH, NUM_CLASSES
from tessera.sources.pictures import read_pictures
from tessera.sources.tables import read_table, table_version

NUM_WORDS = 20000
MAX_LEN = 200
TRANSFER_SIZE = 224
WORD_FEATURES = 1 << 17
VECTOR_SIZE = 128
PENALTIES = (0.3, 0.1, 0.03)  # of the model on mean word vectors, strongest first

# Round policies of the image model families: rounds, stop and plateau patience.
SCRATCH_POLICY = RoundPolicy(max_rounds=50, stop_patience=10, plateau_patience=3, solver="l-bfgs",
                             iterations_per_round=10)
GD_POLICY = RoundPolicy(max_rounds=50, stop_patience=10, plateau_patience=3, solver="gd",
                        step_size=1.0, iterations_per_round=10)
HEAD_POLICY = RoundPolicy(max_rounds=15, stop_patience=8, plateau_patience=3, solver="l-bfgs",
                          iterations_per_round=10)
CAR_HEAD_POLICY = RoundPolicy(max_rounds=5, stop_patience=3, plateau_patience=2, solver="l-bfgs",
                              iterations_per_round=10)
FINE_TUNE_STEP = 0.1


# -- text ------------------------------------------------------------------

def text_terms(kind: str, tokens: str = "tokens") -> Column:
    """The numbered terms that a text model reads.

    ``bag_of_words``: every word once; ``word_counts``: all its occurrences;
    ``ngram``: every word and adjacent word pair once. Words are hashed to a
    fixed number of terms, so none is dropped and no vocabulary passes through
    the driver.
    """
    words = F.coalesce(tokens, F.array().cast("array<string>"))
    if kind == "ngram":
        pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
        words = F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))
    terms = hashed_terms(words, WORD_FEATURES)
    return terms if kind == "word_counts" else F.array_distinct(terms)


def _train_on_terms(parts: DataFrame, kind: str, tokens: str, path: str) -> tuple[DataFrame, float | None]:
    """Train, save and reload one model on terms; scores of the test part and the validation accuracy."""
    rows = cut_lineage(parts.select("review_id", "part", "label", text_terms(kind, tokens).alias("terms"),
                                    F.lit(1.0).alias("share")))
    model = fit_terms(rows.where(F.col("part") != "test"), WORD_FEATURES)
    save_terms(parts.sparkSession, model, path)
    loaded = load_terms(parts.sparkSession, path, WORD_FEATURES)
    return rows.where(F.col("part") == "test").select(
        "review_id", "label", term_score(F.col("terms"), F.col("share"), loaded).alias("score")), model.accuracy


def _train_on_vectors(parts: DataFrame, tokens: str, vectors: DataFrame, path: str) -> tuple[DataFrame, float | None]:
    """As ``_train_on_terms``, on the standardized mean of the words' pretrained vectors.

    The penalty falls until validation accuracy no longer rises.
    """
    dim = vectors.select(F.size("vector")).first()[0]
    means = mean_embeddings(parts, "review_id", tokens, vectors).select(
        "review_id", array_to_vector(F.coalesce("mean_vector", F.array_repeat(F.lit(0.0), dim))).alias("_mean"))
    rows = cut_lineage(parts.join(means, "review_id").select("review_id", "part", "label", "_mean"))
    train, val, test = (rows.where(F.col("part") == part) for part in ("train", "val", "test"))
    best, best_accuracy = None, None
    for penalty in PENALTIES:
        model = Pipeline(stages=[
            StandardScaler(inputCol="_mean", outputCol="features", withMean=True),
            LogisticRegression(standardization=False, regParam=penalty, maxIter=30, tol=1e-4)]).fit(train)
        accuracy = model.transform(val).agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        if best is not None and (accuracy is None or accuracy <= best_accuracy):
            break
        best, best_accuracy = model, accuracy
    best.write().overwrite().save(path)
    return best.transform(test).select(
        "review_id", "label", vector_to_array("probability", "float64")[1].alias("score")), best_accuracy


def train_text_models(parts: DataFrame, kinds: list[str], out_dir: str,
                      vectors: DataFrame | None = None, tokens: str = "tokens") -> DataFrame:
    """Train one binary model per kind on ``parts(review_id, part, label, tokens)``.

    ``part`` is 'train', 'val' or 'test'. Each model is fitted on the training
    part, chosen by validation accuracy, saved, and scored on the test part.
    Returns per model: counts, validation and test metrics.
    """
    spark = parts.sparkSession
    parts = cut_lineage(parts.select("review_id", "part", "label", tokens))
    counts = {r["part"]: r["n"] for r in parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    scored_all, summary = None, []
    for kind in kinds:
        path = f"{out_dir}/{kind}/model"
        scored, val_accuracy = (_train_on_vectors(parts, tokens, vectors, path) if kind == "mean_embedding"
                                else _train_on_terms(parts, kind, tokens, path))
        summary.append((kind, val_accuracy))
        scored = scored.select(F.lit(kind).alias("model"), "review_id", "label", "score")
        scored_all = scored if scored_all is None else scored_all.unionByName(scored)
    scored_all = scored_all.withColumn("pred", binary_pred(F.col("score")))
    rates = M.binary_metrics(scored_all, ["model"])
    loss = M.binary_log_loss(scored_all, ["model"]).select("model", "log_loss")
    auc = M.roc_auc(scored_all, ["model"]).select("model", "auc")
    val = spark.createDataFrame(summary, "model string, val_accuracy double")
    return (rates.join(loss, "model").join(auc, "model").join(val, "model")
            .select("model", F.lit(counts.get("train", 0)).cast("long").alias("n_train"),
                    F.lit(counts.get("val", 0)).cast("long").alias("n_val"),
                    F.lit(counts.get("test", 0)).cast("long").alias("n_test"),
                    "val_accuracy", F.col("accuracy").alias("test_accuracy"),
                    F.col("precision").alias("test_precision"), F.col("recall").alias("test_recall"),
                    F.col("f1").alias("test_f1"), F.col("log_loss").alias("test_loss"),
                    F.col("auc").alias("test_auc")))


def _review_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok train/test reviews with lemmas; train divided into train and val (seed 42)."""
    ok = ok_reviews_of(spark, data_dir, "train", "test")
    processed = processed_reviews(spark, data_dir, ok).select(
        "review_id", "split", "label", F.col("lemmatized").alias("tokens"))
    train = stratified_split(processed.where(F.col("split") == "train"), "review_id", "label", 0.2, SEED)
    test = processed.where(F.col("split") == "test").withColumn("part", F.lit("test"))
    return train.unionByName(test).drop("split")


def sentiment_text_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-count, word-pair and mean-vector sentiment models on one split, compared."""
    out = job_dir(spark, "sentiment_text_models", data_dir)
    vectors = read_table(spark, data_dir, "word_vectors")
    result = train_text_models(_review_parts(spark, data_dir), ["bag_of_words", "ngram", "mean_embedding"],
                               out, vectors)
    result.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics").select(
        "model", "n_train", "n_val", "n_test", "val_accuracy", "test_accuracy", "test_auc")


def sentiment_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the encoded corpus to three compared sentiment models.

    Ids are capped and decoded through the word index, the text is cleaned
    and lemmatized, a vocabulary is fitted on the training rows and saved,
    texts are encoded (20,000 ids) and padded to 200, and three models over
    the padded ids (id presence, id counts, and id and id-pair presence)
    are trained with early stopping and tested.
    """
    out = job_dir(spark, "sentiment_model_comparison", data_dir)
    enc = read_table(spark, data_dir, "encoded_reviews")
    capped = enc.select("review_id", "split", "label", cap_ids(F.col("ids"), NUM_WORDS).alias("ids"))
    docs = decode_sequences(capped, "review_id", "ids",
                            word_index_table(read_table(spark, data_dir, "word_index")), NUM_WORDS,
                            keep=("split", "label"))
    processed = cut_lineage(preprocess(docs, lemmatizer(spark, data_dir)).select(
        "review_id", "split", "label", "lemmatized"))
    vocab = fit_vocabulary(processed.where(F.col("split") == "train"), "review_id", "lemmatized")
    vocab.write.mode("overwrite").parquet(f"{out}/vocabulary")
    vocab = spark.read.parquet(f"{out}/vocabulary")
    ids = encode_sequences(processed, "review_id", "lemmatized", vocab, NUM_WORDS, keep=("split", "label"))
    rows = ids.select("review_id", "split", "label", F.transform(
        F.filter(pad_sequence(F.col("ids"), MAX_LEN), lambda i: i > 0), lambda i: i.cast("string")).alias("tokens"))
    train = stratified_split(rows.where(F.col("split") == "train"), "review_id", "label", 0.2, SEED)
    test = rows.where(F.col("split") == "test").withColumn("part", F.lit("test"))
    parts = train.unionByName(test).drop("split")
    result = train_text_models(parts, ["bag_of_words", "word_counts", "ngram"], out)
    names = {"bag_of_words": "id_presence", "word_counts": "id_counts", "ngram": "id_pairs"}
    result = result.withColumn("model", F.element_at(
        F.create_map(*[F.lit(x) for kv in names.items() for x in kv]), F.col("model")))
    result.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics").select(
        "model", "test_accuracy", "test_precision", "test_recall", "test_f1", "test_loss", "test_auc")


def new_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every ok review from a word-presence model trained on train reviews.

    20% of the training reviews (by label, seed 42) choose the best round; test
    and unlabeled reviews play no part in training. The fitted model is
    saved with the vocabulary of the training reviews beside it, loaded back,
    and used to score every ok review.
    """
    out = job_dir(spark, "new_text_sentiment", data_dir)
    ok = ok_reviews_of(spark, data_dir)
    processed = cut_lineage(processed_reviews(spark, data_dir, ok).select(
        "review_id", "split", "label", F.col("lemmatized").alias("tokens")))
    train = processed.where(F.col("split") == "train")
    parts = stratified_split(train, "review_id", "label", 0.2, SEED)
    terms = text_terms("bag_of_words").alias("terms")
    rows = cut_lineage(parts.select("part", "label", terms, F.lit(1.0).alias("share")))
    save_terms(spark, fit_terms(rows, WORD_FEATURES), f"{out}/model")
    fit_vocabulary(train, "review_id", "tokens").write.mode("overwrite").parquet(f"{out}/vocabulary")
    loaded = load_terms(spark, f"{out}/model", WORD_FEATURES)
    scored = processed.select("review_id", terms).select(
        "review_id", term_score(F.col("terms"), F.lit(1.0), loaded).alias("score"))
    pred = binary_pred(F.col("score"))
    return scored.select("review_id", "score", sentiment_name(pred).alias("sentiment"),
                         binary_confidence(F.col("score"), pred).alias("confidence"))


def word_embedding_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """128-dimensional vectors of every word used at least 5 times in train reviews, equal for any partitioning."""
    out = job_dir(spark, "word_embedding_learning", data_dir)
    train = ok_reviews_of(spark, data_dir, "train")
    texts = cut_lineage(processed_reviews(spark, data_dir, train).select("lemmatized"))
    vectors = learn_word_vectors(texts, "lemmatized", VECTOR_SIZE, seed=SEED)
    vectors.write.mode("overwrite").parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")


def sentiment_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors learned with the sentiment decision: word, token_id, vector and polarity.

    A review's mean word vector is trained to tell positive from negative
    training reviews. ``polarity`` is the learned decision applied to the
    word's vector. Vectors start from a hash of seed and word, so the same seed
    gives the same vectors for any partitioning. Words beyond the 20,000-id
    cap share the vector of '<OOV>'.
    """
    out = job_dir(spark, "sentiment_word_vectors", data_dir)
    train = cut_lineage(processed_reviews(spark, data_dir, ok_reviews_of(spark, data_dir, "train")).select(
        "review_id", "label", "lemmatized"))
    vocab = fit_vocabulary(train, "review_id", "lemmatized").where(F.col("token_id") < NUM_WORDS)
    words = [r.word for r in vocab.orderBy("token_id").collect()]  # capped; ids run from 1 without gaps
    rows = cut_lineage(encode_sequences(train, "review_id", "lemmatized", vocab, NUM_WORDS, keep=("label",)).select(
        F.lit("train").alias("part"), "label", F.transform("ids", lambda i: i - 1).alias("terms"),
        (F.lit(1.0) / F.greatest(F.size("ids"), F.lit(1))).alias("share")))
    first = np.stack([np.random.default_rng([SEED, *word.encode()]).normal(0, 0.01, VECTOR_SIZE) for word in words])
    decision = np.random.default_rng(SEED).normal(size=VECTOR_SIZE)
    vectors, decision = fit_term_vectors(rows, first, decision)
    vectors = vectors.astype(np.float32)
    table = [(word, i + 1, vectors[i].tolist(), float((vectors[i] * decision).sum())) for i, word in enumerate(words)]
    spark.createDataFrame(table, "word string, token_id int, vector array<float>, polarity double").write.mode(
        "overwrite").parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")


# -- images ----------------------------------------------------------------

def _image_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images (pixels as bytes) with part 'train', 'val' (20% of train, seed 42) or 'test'."""
    images = stored_pixels(valid_images(spark, data_dir))
    train = stratified_split(images.where(F.col("split") == "train"), "image_id", "label", 0.2, SEED)
    test = images.where(F.col("split") == "test").withColumn("part", F.lit("test"))
    return train.unionByName(test)


def _as_features(images: DataFrame, *keys: str) -> DataFrame:
    floats = F.col("pixels") if isinstance(images.schema["pixels"].dataType, ArrayType) else bytes_to_unit_floats("pixels")
    return images.select(*keys, array_to_vector(floats).alias("features"), "label")


def _fit_scratch(parts: DataFrame, policy: RoundPolicy, best_path: str, **resume):
    """Train a perceptron on one augmented copy of each training image."""
    train = _as_features(augment(parts.where(F.col("part") == "train"), 1, SEED))
    val = _as_features(parts.where(F.col("part") == "val"))
    n_in = IMAGE_HEIGHT * IMAGE_WIDTH * IMAGE_CHANNELS
    return fit_in_rounds(train, val, [n_in, 64, NUM_CLASSES], policy, best_path, **resume)


def train_scratch_model(spark: SparkSession, data_dir: str, policy: RoundPolicy, job: str):
    """Perceptron on augmented training pixels, chosen by validation accuracy.

    Returns (fit result, counts, test row, output folder).
    """
    out = job_dir(spark, job, data_dir)
    parts = cut_lineage(_image_parts(spark, data_dir))
    counts = {r["part"]: r["n"] for r in parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    fitted = _fit_scratch(parts, policy, f"{out}/best")
    save_with_classes(fitted.model, object_classes(spark, data_dir), f"{out}/saved")
    history_frame(spark, fitted.history).write.mode("overwrite").parquet(f"{out}/history")
    test = probabilities(fitted.model, _as_features(parts.where(F.col("part") == "test"), "image_id"))
    evaluated = M.multiclass_evaluation(test.withColumn("model", F.lit("scratch")), ["model"],
                                        label="label", pred="pred_label").first()
    return fitted, counts, evaluated, out


def image_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the from-scratch image model and report its test result."""
    fitted, counts, ev, _ = train_scratch_model(spark, data_dir, SCRATCH_POLICY, "image_classifier_training")
    return spark.createDataFrame(
        [(counts.get("train", 0), counts.get("val", 0), counts.get("test", 0), fitted.best_round,
          float(ev["accuracy"]) if ev else None, float(ev["cross_entropy"]) if ev else None)],
        "n_train bigint, n_val bigint, n_test bigint, best_round int, test_accuracy double, test_loss double")


def fit_with_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round history of the image model trained by gradient descent with step halving."""
    fitted, _, _, out = train_scratch_model(spark, data_dir, GD_POLICY, "fit_with_validation")
    return spark.read.parquet(f"{out}/history")


def resumable_training(spark: SparkSession, data_dir: str, out: str, stop_after: int | None = None) -> DataFrame:
    """Start or continue the training of ``fit_with_validation`` whose rounds are stored in ``out``; its history.

    ``start`` counts the calls that trained: a call takes up the work after the
    last complete round of the one before. ``stop_after`` ends it after that round.
    """
    fitted = _fit_scratch(_image_parts(spark, data_dir), GD_POLICY, f"{out}/best", journal=f"{out}/rounds",
                          stop_after=stop_after)
    return history_frame(spark, fitted.history, with_start=True)


def image_batch_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify valid test images with a model trained on the train split.

    Features are the frozen backbone's pooled outputs; the classifier is a
    multinomial logistic regression saved with the class dictionary.
    """
    out = job_dir(spark, "image_batch_classification", data_dir)
    images = stored_pixels(valid_images(spark, data_dir)).withColumn(
        "features", array_to_vector(extract_features(F.col("pixels"), IMAGE_HEIGHT, IMAGE_WIDTH)))
    classes = object_classes(spark, data_dir)
    pipeline = Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="_scaled", withMean=True),
        LogisticRegression(featuresCol="_scaled", labelCol="label", regParam=0.01, maxIter=200)])
    model = pipeline.fit(images.where(F.col("split") == "train"))
    save_with_classes(model, classes, f"{out}/saved")
    loaded, saved_classes = load_with_classes(spark, f"{out}/saved")
    names = class_name_literal(saved_classes)
    scored = loaded.transform(images.where(F.col("split") == "test")).select(
        "image_id", vector_to_array("probability", "float64").alias("probs"))
    return classify_probs(scored, "image_id", names)


def classify_probs(scored: DataFrame, id_col: str, names) -> DataFrame:
    """Predicted class, confidence and top three (with names) from ``probs``."""
    top = top_k_pct(F.col("probs"), 3)
    pred = argmax(F.col("probs"))
    return scored.select(
        id_col, pred.alias("pred_label"), F.element_at(names, pred).alias("class_name"),
        F.round(F.array_max("probs") * 100.0, 1).alias("confidence"),
        F.transform(top, lambda s: F.struct(F.element_at(names, s["label"]).alias("class_name"),
                                            s["pct"].alias("pct"))).alias("top3"))


# -- transfer learning -----------------------------------------------------

def backbone_features(images: DataFrame, height: int, width: int, network) -> DataFrame:
    """Resize to the backbone's input size and pool its outputs, in one pass per task."""
    return images.withColumn("features", resized_features(F.col("pixels"), F.lit(height), F.lit(width),
                                                          TRANSFER_SIZE, network)).drop("pixels")


def _version_dir(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """Output folder of ``job`` for the present files of ``table`` and the backbone.

    A changed table or network never meets old results.
    """
    versions = [table_version(spark, data_dir, name) for name in (table, "network_layers")]
    return f"{job_dir(spark, job, data_dir)}/{'-'.join(versions)}"


def backbone_feature_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one frozen-backbone feature vector per valid image, computed once."""
    out = f"{_version_dir(spark, 'backbone_feature_extraction', data_dir, 'images')}/features"
    feats = backbone_features(stored_pixels(valid_images(spark, data_dir)), IMAGE_HEIGHT, IMAGE_WIDTH,
                              backbone(spark, data_dir))
    feats.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{_version_dir(spark, 'backbone_feature_extraction', data_dir, 'images')}/features"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return backbone_feature_extraction(spark, data_dir)
    return spark.read.parquet(path)


def _feature_parts(features: DataFrame, id_col: str) -> DataFrame:
    train = stratified_split(features.where(F.col("split") == "train"), id_col, "label", 0.2, SEED)
    test = features.where(F.col("split") == "test").withColumn("part", F.lit("test"))
    return train.unionByName(test)


def train_head(parts: DataFrame, n_classes: int, policy: RoundPolicy, out: str,
               initial=None, scaler=None):
    """Fit (or continue) a standardized perceptron head on ``features`` arrays."""
    vec = parts.withColumn("_f", array_to_vector("features"))
    if scaler is None:
        scaler = StandardScaler(inputCol="_f", outputCol="_scaled", withMean=True).fit(
            vec.where(F.col("part") == "train"))
    scaled = scaler.transform(vec).select(F.col("_scaled").alias("features"), "label", "part")
    layers = [parts.select(F.size("features")).first()[0], 32, n_classes]
    fitted = fit_in_rounds(scaled.where(F.col("part") == "train"), scaled.where(F.col("part") == "val"),
                           layers, policy, f"{out}/best", initial_weights=initial)
    return fitted, scaler


def _head_pipeline(scaler, head) -> PipelineModel:
    """Scaler and head as one pipeline reading an ``_f`` vector column."""
    return PipelineModel(stages=[scaler, head.copy().setFeaturesCol("_scaled")])


def _history(spark, fitted, phase: int) -> DataFrame:
    return history_frame(spark, fitted.history).withColumn("phase", F.lit(phase))


def transfer_head_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 1: fit a classifier head on stored backbone features; save it; report rounds."""
    out = _version_dir(spark, "transfer_head_training", data_dir, "images")
    parts = cut_lineage(_feature_parts(_stored_features(spark, data_dir), "image_id"))
    fitted, scaler = train_head(parts, NUM_CLASSES, HEAD_POLICY, out)
    save_with_classes(_head_pipeline(scaler, fitted.model), object_classes(spark, data_dir), f"{out}/saved")
    _history(spark, fitted, 1).write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 2: resume the phase-1 head by gradient descent at a tenth of the step; keep the better."""
    out = _version_dir(spark, "continue_training", data_dir, "images")
    phase1_dir = _version_dir(spark, "transfer_head_training", data_dir, "images")
    if not model_exists(spark, f"{phase1_dir}/saved"):
        transfer_head_training(spark, data_dir)
    phase1, classes = load_with_classes(spark, f"{phase1_dir}/saved")
    scaler, head = phase1.stages[0], phase1.stages[1]
    parts = cut_lineage(_feature_parts(_stored_features(spark, data_dir), "image_id"))
    policy = RoundPolicy(max_rounds=10, stop_patience=8, plateau_patience=3, solver="gd",
                         step_size=FINE_TUNE_STEP * GD_POLICY.step_size, iterations_per_round=10)
    fitted, _ = train_head(parts, NUM_CLASSES, policy, out, initial=head.weights, scaler=scaler)
    phase1_hist = spark.read.parquet(f"{phase1_dir}/history")
    phase1_best = phase1_hist.where("is_best").first()["val_accuracy"]
    phase2_best = fitted.history[fitted.best_round - 1]["val_accuracy"]
    keep_phase2 = phase2_best > phase1_best
    kept = _head_pipeline(scaler, fitted.model) if keep_phase2 else phase1
    save_with_classes(kept, classes, f"{out}/saved")
    return _history(spark, fitted, 2).withColumn("kept_phase", F.lit(2 if keep_phase2 else 1))


def image_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and loss of the from-scratch model and the transfer head, side by side."""
    _, _, scratch, _ = train_scratch_model(spark, data_dir, SCRATCH_POLICY, "image_model_comparison")
    continue_training(spark, data_dir)
    head, _ = load_with_classes(spark, f"{_version_dir(spark, 'continue_training', data_dir, 'images')}/saved")
    test = _stored_features(spark, data_dir).where(F.col("split") == "test").withColumn(
        "_f", array_to_vector("features"))
    scored = head.transform(test).select(
        F.lit("transfer").alias("model"), "label", vector_to_array("probability", "float64").alias("probs"))
    scored = scored.withColumn("pred_label", argmax(F.col("probs")))
    transfer = M.multiclass_evaluation(scored, ["model"], label="label", pred="pred_label")
    rows = spark.createDataFrame([("scratch", int(scratch["n"]), float(scratch["accuracy"]),
                                   float(scratch["cross_entropy"]))],
                                 "model string, n bigint, accuracy double, cross_entropy double")
    return rows.unionByName(transfer).select(
        "model", F.col("n").alias("n_test"), F.col("accuracy").alias("test_accuracy"),
        F.col("cross_entropy").alias("test_loss"))


# -- car photos ------------------------------------------------------------

def car_features(photos: DataFrame, network) -> DataFrame:
    """Backbone features of decodable photos resized to the transfer input size."""
    return photos.withColumn("features", resized_features(F.col("rgb"), F.col("height"), F.col("width"),
                                                          TRANSFER_SIZE, network))


def train_car_model(photos: DataFrame, classes: DataFrame, out: str) -> DataFrame:
    """Fit the head on the ``features`` of train ``photos`` in two phases; save the better model with its classes."""
    spark, n_classes = photos.sparkSession, classes.count()
    feats = cut_lineage(photos.where("label is not null").select("path", "split", "label", "features"))
    train = stratified_split(feats.where(F.col("split") == "train"), "path", "label", 0.2, SEED)
    parts = cut_lineage(train)
    first, scaler = train_head(parts, n_classes, CAR_HEAD_POLICY, f"{out}/phase1")
    policy = RoundPolicy(max_rounds=10, stop_patience=3, plateau_patience=2, solver="gd",
                         step_size=FINE_TUNE_STEP * GD_POLICY.step_size, iterations_per_round=10)
    second, _ = train_head(parts, n_classes, policy, f"{out}/phase2",
                           initial=first.model.weights, scaler=scaler)
    better = second if (second.history[second.best_round - 1]["val_accuracy"]
                        > first.history[first.best_round - 1]["val_accuracy"]) else first
    save_with_classes(_head_pipeline(scaler, better.model), classes, f"{out}/saved")
    history = _history(spark, first, 1).unionByName(_history(spark, second, 2))
    history.write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def car_model(spark: SparkSession, data_dir: str):
    """The saved car model and class dictionary; trained and saved first if the photos have none yet."""
    out = _version_dir(spark, "car_model_training", data_dir, "photo_files")
    if not model_exists(spark, f"{out}/saved"):
        listing = photo_files_listing(spark, data_dir)
        classes = index_classes(listing)
        photos = scan_photos(listing, classes).where("decodable and label is not null")
        train_car_model(car_features(photos, backbone(spark, data_dir)), classes, out)
    return load_with_classes(spark, f"{out}/saved")


def photo_folder_model(spark: SparkSession, root: str, network, out: str, encoded: bool = False):
    """As ``car_model``, for a real folder '<root>/train/<class>/<file>' of photos and a model saved in ``out``.

    ``encoded`` says that file names are percent-encoded on disk.
    """
    if not model_exists(spark, f"{out}/saved"):
        files = read_photo_folder(spark, root)
        listing = photo_listing(files.withColumn("path", F.url_decode("path")) if encoded else files, "file")
        whole = listing.where(picture_sizes(F.col("content"))["height"].isNotNull()).drop("content")
        classes = index_classes(listing)
        # features are found where pictures are decoded: by all tasks, and without shuffling pixels
        pictures = car_features(read_pictures(spark, root), network).select("file", "features")
        train_car_model(whole.join(pictures, "file").join(classes, "class_name"), classes, out)
    return load_with_classes(spark, f"{out}/saved")


def car_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car app start-up: reuse the saved model if present, else train and save it.

    Returns the training history (phase, round, losses, accuracy, step) of
    the saved model.
    """
    car_model(spark, data_dir)
    out = _version_dir(spark, "car_model_training", data_dir, "photo_files")
    return spark.read.parquet(f"{out}/history").select(
        "phase", "round", "train_loss", "val_loss", "val_accuracy", "step_size", "is_best")

