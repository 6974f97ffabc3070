"""Upload checks and safe names on filenames made up for the test."""

from pyspark.sql import functions as F

from tessera.functions.files import reject_reason, safe_filename


def test_reject_reasons(spark):
    rows = [("a.JPG", b"x"), ("a.tar.png", b"x"), ("a.webp", b""), (".png", b"x"), ("png", b"x"),
            ("a.gif", b"x"), ("a.png.exe", b"x"), (None, b"x"), ("", b"x"), ("   ", b"x"), ("a.png", None)]
    df = spark.createDataFrame(rows, "filename string, content binary")
    got = [r.reason for r in df.select(reject_reason(F.col("content"), F.col("filename")).alias("reason")).collect()]
    assert got == [None, None, None, None, "bad_extension", "bad_extension", "bad_extension",
                   "empty_name", "empty_name", "bad_extension", "missing_file"]


def test_safe_names(spark):
    names = ["../../my car.png", "voiture été.jpg", ".png", "C:\\Users\\x\\y.png", "ダウンロード.png",
             "a\tb  c.jpg", "__init__.py", "", "..."]
    df = spark.createDataFrame([(n,) for n in names], "filename string")
    out = df.select("filename", safe_filename(F.col("filename")).alias("safe"))
    got = [r.safe for r in out.collect()]
    assert got[:3] == ["my_car.png", "voiture_ete.jpg", "png"]
    assert got[3] == "CUsersxy.png"
    assert got[4] == "png"
    assert got[5] == "a_b_c.jpg"
    assert got[6] == "init__.py"
    assert got[7] == "" and got[8] == ""
    again = [r.s for r in out.select(safe_filename(F.col("safe")).alias("s")).collect()]
    assert again == got
