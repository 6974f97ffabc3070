"""Stream jobs over record files written here, stopped and restarted from the checkpoint."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.plans.uploads import intake_outcome
from tessera.sources.tables import SCHEMAS
from tessera.streaming.ingest import count_upload_intake, ingest_review_stream, read_ingested_reviews


def write_file(spark, rows, schema, folder):
    """Write rows as one Parquet file that appears in the inbox (the parent of ``folder``) at once."""
    inbox, name = os.path.split(folder)
    staging = os.path.join(os.path.dirname(inbox), f"staging-{name}")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            os.rename(os.path.join(staging, name), f"{folder}-{name}")


def review(i, split="train", text="good film", label=1):
    return (i, 10, split, text, 8, label, dt.datetime(2026, 1, 1))


def test_review_stream_once_per_id_across_restarts(spark, tmp_path):
    inbox, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(inbox)
    write_file(spark, [review(1), review(2, "Test "), review(3, "train", "   ")], SCHEMAS["reviews"], f"{tmp_path}/in/a")
    ingest_review_stream(spark, inbox, out, ck)
    # a copy of review 1 arrives again in a later file, with a new review
    write_file(spark, [review(1), review(4, "unsup", "meh", None)], SCHEMAS["reviews"], f"{tmp_path}/in/b")
    ingest_review_stream(spark, inbox, out, ck)
    ingest_review_stream(spark, inbox, out, ck)
    rows = {r.review_id: (r.split, r.status, r.reason) for r in read_ingested_reviews(spark, out).collect()}
    assert rows == {1: ("train", "ok", None), 2: ("test", "ok", None),
                    3: ("train", "quarantined", "missing_text"), 4: ("unsup", "ok", None)}


def upload(i, name, hour, content=b"x"):
    return (i, f"inbox/{i}", name, content, dt.datetime(2026, 1, 1, hour, 30))


def test_intake_counts_late_rows_and_restart(spark, tmp_path):
    inbox, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(inbox)
    write_file(spark, [upload(1, "a.png", 5), upload(2, "b.gif", 5), upload(3, None, 6)],
               SCHEMAS["uploads"], f"{tmp_path}/in/a")
    count_upload_intake(spark, inbox, out, ck, intake_outcome)
    # a late upload from hour 1 and a repeat of upload 1 arrive later
    write_file(spark, [upload(4, "c.jpg", 1), upload(1, "a.png", 5), upload(5, "d.png", 6, None)],
               SCHEMAS["uploads"], f"{tmp_path}/in/b")
    count_upload_intake(spark, inbox, out, ck, intake_outcome)
    got = {(r.window_start.hour, r.outcome): r.n for r in spark.read.parquet(f"{out}/counts").collect()}
    assert got == {(5, "accepted"): 1, (5, "bad_extension"): 1, (6, "empty_name"): 1,
                   (1, "accepted"): 1, (6, "missing_file"): 1}
    assert sum(got.values()) == 5
