"""Declared schemas and schema-checked reads of the input tables.

Every table is read from ``<data_dir>/<name>.parquet``. The reader checks the
file's columns against the declared schema before any job runs, so a renamed
or retyped column fails loudly at planning time instead of producing wrong
results, and it projects the declared columns only, which lets Parquet prune
everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_IMAGE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("title_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("posted_at", T.TimestampType()),
    ]),
    "review_scores": T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("review_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]),
    "encoded_reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("label", T.IntegerType()),
    ]),
    "word_index": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]),
    "lexicon": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]),
    "word_vectors": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]),
    "class_names": T.StructType([
        T.StructField("task", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("class_name", T.StringType()),
    ]),
    "images": T.StructType([
        T.StructField("image_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("image", _IMAGE),
        T.StructField("label", T.IntegerType()),
    ]),
    "image_scores": T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("image_id", T.LongType()),
        T.StructField("probs", T.ArrayType(T.DoubleType())),
    ]),
    "photo_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "uploads": T.StructType([
        T.StructField("upload_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]),
    "train_logs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("phase", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("val_accuracy", T.DoubleType()),
        T.StructField("lr", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
}


class SchemaMismatch(ValueError):
    """A table's stored columns differ from its declared schema."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            return False
        stored_fields = {f.name: f.dataType for f in stored.fields}
        return all(f.name in stored_fields and _same_type(stored_fields[f.name], f.dataType)
                   for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _same_type(stored.elementType,
                                                              declared.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return type(stored) is type(declared)


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Verify ``df`` carries the declared columns of ``name``; project them in order."""
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _same_type(stored[field.name], field.dataType):
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Digest of the paths, sizes and times of the table's files; it changes whenever the table does."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    return f"{(files.agg(F.bit_xor('file')).first()[0] or 0) % (1 << 64):016x}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Schema-checked read of table ``name`` under ``data_dir``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if name in SCHEMAS:
        return check_schema(df, name)
    return df
