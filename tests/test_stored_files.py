"""The stored-files table: any batching, any order and replays give one table."""

import datetime as dt

from tessera.operators.stored_files import merge_stored_files

COLS = "upload_id long, safe_name string, path string, content binary, uploaded_at timestamp"


def up(i, name, minute):
    return (i, name, f"inbox/{i}", bytes([i]), dt.datetime(2026, 1, 1, 0, minute))


ROWS = [up(1, "a.png", 0), up(2, "a.png", 5), up(3, "b.png", 1), up(4, "a.png", 5), up(5, "c.jpg", 2)]


def table(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_order_and_replay(spark, tmp_path):
    whole = merge_stored_files(spark, str(tmp_path / "one"), spark.createDataFrame(ROWS, COLS))
    got = {r.safe_name: (r.upload_id, r.versions) for r in whole.collect()}
    # a.png: uploads 2 and 4 tie on time, the greater id wins; three uploads carried the name
    assert got == {"a.png": (4, 3), "b.png": (3, 1), "c.jpg": (5, 1)}
    target = str(tmp_path / "many")
    for batch in (ROWS[3:], ROWS[:2], ROWS[2:3], ROWS[:2]):
        last = merge_stored_files(spark, target, spark.createDataFrame(batch, COLS))
    assert table(last) == table(whole)


def test_a_merge_writes_only_its_own_files(spark, tmp_path):
    target = tmp_path / "table"
    merge_stored_files(spark, str(target), spark.createDataFrame(ROWS[:4], COLS))
    before = {p: p.stat().st_mtime_ns for p in target.rglob("*.parquet")}
    merge_stored_files(spark, str(target), spark.createDataFrame(ROWS[4:], COLS))
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    added = [str(p) for p in target.rglob("*.parquet") if p not in before and p.parent.name == "contents"]
    assert [r.upload_id for r in spark.read.parquet(*added).collect()] == [5]


def test_a_merge_interrupted_after_its_files_is_repeated(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, COLS)
    whole = table(merge_stored_files(spark, str(tmp_path / "one"), rows))
    rows.where("upload_id in (3, 4)").select("upload_id", "path", "content").write.parquet(
        str(tmp_path / "two" / "contents"))
    assert table(merge_stored_files(spark, str(tmp_path / "two"), rows)) == whole
