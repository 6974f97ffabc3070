"""Length profiles on the worked example lengths 10, 50, 60, 200, 201, 1000."""

import pytest

from tessera.operators.profile import box_stats, coverage, length_histogram

LENGTHS = [10, 50, 60, 200, 201, 1000]


@pytest.fixture
def lengths(spark):
    return spark.createDataFrame([(1, n) for n in LENGTHS], "label int, length int")


def test_histogram_bins(lengths):
    rows = {r.bin: r.n for r in length_histogram(lengths, "length", 50).collect()}
    assert len(rows) == 50
    assert {b: n for b, n in rows.items() if n} == {0: 1, 2: 2, 9: 2, 49: 1}


def test_histogram_constant_lengths(spark):
    df = spark.createDataFrame([(5,), (5,)], "length int")
    rows = length_histogram(df, "length", 50).collect()
    assert sum(r.n for r in rows) == 2 and [r for r in rows if r.n][0].bin == 0


def test_box_stats_example(lengths):
    r = box_stats(lengths, "label", "length").first()
    assert (r.q1, r.median, r.q3) == (52.5, 130.0, 200.75)
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (10, 201, 1)


def test_coverage_example(lengths):
    got = {r.threshold: r.pct for r in coverage(lengths, [50, 60, 200, 210]).collect()}
    assert got[50] == pytest.approx(100 / 3)
    assert got[60] == pytest.approx(50)
    assert got[200] == pytest.approx(200 / 3)
    assert got[210] == pytest.approx(500 / 6)
