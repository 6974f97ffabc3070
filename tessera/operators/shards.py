"""Shuffled training batches in shard files that readers outside Spark take one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.sampling import assign_batches

BATCHES_PER_SHARD = 64


def write_shards(rows: DataFrame, id_col: str, path: str, batch_size: int, seed: int,
                 batches_per_shard: int = BATCHES_PER_SHARD) -> DataFrame:
    """Shuffle ``rows`` into batches and write whole batches to ``<path>/shard=<n>``, one Parquet file each.

    Records stand in order of batch and position. The seed and the ids alone
    decide which row lands where. Spark moves finished files into place when
    the whole job succeeds, so a failed write leaves no partial shard. Returns
    the rows read back from the files, with shard, batch and position.
    """
    batches = assign_batches(rows, id_col, batch_size, 1, seed).drop("epoch")
    placed = rows.join(batches, id_col).withColumn("shard", F.floor(F.col("batch") / batches_per_shard).cast("int"))
    (placed.repartition("shard").sortWithinPartitions("shard", "batch", "position")
     .write.mode("overwrite").partitionBy("shard").parquet(path))
    return rows.sparkSession.read.schema(placed.schema).parquet(path)
