"""CSV export and import: exact round trips of awkward text."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from creatorscope.plans import jobs
from creatorscope.sources import csv_io
from tests.compare import diff_rows

SCHEMA = "name string, note string, n bigint, x double, d date"

# Made-up rows for the test: quotes, commas, line breaks, outer spaces,
# emoji, an HTML entity, an empty string and NULLs.
ROWS = [
    ('say "hi"', "a,b,c", 1, 0.1 + 0.2, dt.date(2024, 2, 29)),
    ("  padded  ", "line one\nline two", -9_007_199_254_740_993, 1e-300, None),
    ("emoji 🎬✨", "Tom &amp; Jerry", 0, -0.0, dt.date(1970, 1, 1)),
    ("", None, None, None, dt.date(2026, 7, 1)),
    ('"', '""', 2, 123456789.123456789, None),
    ("tab\there", "crlf\r\nend", 3, float("inf"), None),
]


def _expected():
    # An empty field reads back as NULL; nothing else may change.
    return [tuple(None if v == "" else v for v in r) for r in ROWS]


def test_round_trip_keeps_every_value(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    folder = os.path.join(tmp_dir, "out")
    csv_io.write_csv(df, folder)
    back = csv_io.read_csv(spark, folder, df.schema).collect()
    assert diff_rows(back, _expected(), tol=0.0) is None, diff_rows(back, _expected(), tol=0.0)


def test_overwrite_replaces_earlier_output(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "out")
    df = spark.createDataFrame(ROWS, SCHEMA)
    csv_io.write_csv(df, folder)
    csv_io.write_csv(df.limit(2), folder)
    assert len(csv_io.read_csv(spark, folder, df.schema).collect()) == 2


def test_single_file_is_ordered(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "out")
    df = spark.range(500).select(F.col("id").alias("n"), (F.col("id") % 7).cast("string").alias("k")).repartition(5)
    csv_io.write_csv(df, folder, order_by=[F.col("k").asc(), F.col("n").desc()], single_file=True)
    files = glob.glob(os.path.join(folder, "part-*"))
    assert len(files) == 1
    back = csv_io.read_csv(spark, folder, df.schema).collect()
    assert [(r.k, r.n) for r in back] == sorted(((r.k, r.n) for r in df.collect()), key=lambda t: (t[0], -t[1]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_candidates_read_back_unchanged(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = [tuple(None if v == "" else v for v in r) for r in jobs.discover_channels(spark, data_dir).collect()]
    got = jobs.export_candidates_csv(spark, data_dir).collect()
    assert diff_rows(got, want, ordered=True, tol=0.0) is None, diff_rows(got, want, ordered=True, tol=0.0)
