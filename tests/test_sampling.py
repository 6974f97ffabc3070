"""Seeded splits, batches and global ranks against brute-force versions."""

import hashlib

from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_number
from tessera.operators.sampling import assign_batches, class_quotas, stratified_split


def md5_key(seed, *parts):
    return hashlib.md5(":".join([str(seed), *map(str, parts)]).encode()).hexdigest()


def test_quotas_by_largest_remainder(spark):
    # 70 rows of label 0 and 13 of label 1 and 2 of label 2: target ceil(0.2 * 85) = 17.
    rows = [(i, 0) for i in range(70)] + [(100 + i, 1) for i in range(13)] + [(200, 2), (201, 2)]
    df = spark.createDataFrame(rows, "id long, label int")
    quotas = {r.label: r.quota for r in class_quotas(df, "label", 0.2).collect()}
    assert sum(quotas.values()) == 17
    # exact shares 14.0, 2.6, 0.4: floors 14, 2, 0; the leftover goes to label 1
    assert quotas == {0: 14, 1: 3, 2: 0}


def test_stratified_split_matches_brute_force(spark):
    rows = [(i * 7 + 3, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, label int").repartition(5)
    got = {r.id: r.part for r in stratified_split(df, "id", "label", 0.2, 42).collect()}
    quotas = {r.label: r.quota for r in class_quotas(df, "label", 0.2).collect()}
    expect = {}
    for label in range(3):
        ids = sorted((md5_key(42, i), i) for i, lab in rows if lab == label)
        for rank, (_, i) in enumerate(ids):
            expect[i] = "val" if rank < quotas[label] else "train"
    assert got == expect


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(500)], "id long, label int")
    a = {r.id: r.part for r in stratified_split(df.repartition(1), "id", "label").collect()}
    b = {r.id: r.part for r in stratified_split(df.repartition(7), "id", "label").collect()}
    assert a == b


def test_batches_laws(spark):
    df = spark.createDataFrame([(i,) for i in range(150)], "id long")
    rows = assign_batches(df, "id", batch_size=64, epochs=3, seed=5).collect()
    assert len(rows) == 450
    for e in (1, 2, 3):
        ids = [r.id for r in rows if r.epoch == e]
        assert sorted(ids) == list(range(150))
    assert len({(r.epoch, r.batch, r.position) for r in rows}) == 450
    assert max(r.position for r in rows) < 64
    order = {e: [r.id for r in sorted((r for r in rows if r.epoch == e), key=lambda r: (r.batch, r.position))]
             for e in (1, 2)}
    assert order[1] != order[2]


def test_global_row_number_equals_sort(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(400)], "id long, k int")
    ranked = global_row_number(df, [F.col("k").desc(), F.col("id")], "rank", num_ranges=6).collect()
    expect = sorted(((-k, i) for i, k in [(r.id, r.k) for r in ranked]))
    got = sorted(((r.rank, r.id) for r in ranked))
    assert [i for _, i in got] == [i for _, i in expect]
    assert [r for r, _ in got] == list(range(1, 401))
