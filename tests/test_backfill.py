"""The monthly backfill equals a separate point-in-time discovery run per month."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creatorscope.plans import backfill, jobs, pipelines
from creatorscope.sources.tables import Tables
from tests.compare import diff_rows

FIRST, LAST = dt.date(2024, 4, 1), dt.date(2026, 7, 1)


def test_month_starts_cover_both_ends():
    starts = backfill.month_starts(dt.date(2025, 11, 1), dt.date(2026, 2, 1))
    assert starts == [dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1)]


# Every month on the copy with nulls and repeated keys; every fourth month and
# the last on the regular tables.
@pytest.mark.parametrize("folder,step", [("odd", 1), ("sf0.001", 4)])
def test_each_month_equals_point_in_time_run(spark, data_root, folder, step):
    data_dir = os.path.join(data_root, folder)
    inputs = jobs._inputs(Tables(spark, data_dir))
    history = backfill.rank_history(inputs, FIRST, LAST).cache()
    assert history.columns == backfill.HISTORY_COLUMNS
    starts = backfill.month_starts(FIRST, LAST)
    for month in starts[::step] + starts[-1:]:
        instant = dt.datetime.combine(month, dt.time(), tzinfo=dt.timezone.utc)
        want = (
            pipelines.discover_channels(pipelines.visible_before(inputs, instant), as_of=month)
            .select("channel_name", "channel_id", "appearances", "final_score")
            .collect()
        )
        got = (
            history.where(F.col("as_of") == F.lit(month))
            .orderBy("rank")
            .select("channel_name", "channel_id", "appearances", "final_score")
            .collect()
        )
        assert len(got) <= 30
        assert diff_rows(got, want, ordered=True) is None, (month, diff_rows(got, want, ordered=True))
    ranks = history.groupBy("as_of").agg(F.max("rank").alias("hi"), F.count("*").alias("n")).collect()
    assert all(r.hi == r.n for r in ranks)


def _plain_churn(rows, first, last):
    by_month: dict = {}
    for r in rows:
        by_month.setdefault(r[0], set()).add((r[1], r[2]))
    starts = backfill.month_starts(first, last)
    out = []
    for before, month in zip(starts, starts[1:]):
        now, prev = by_month.get(month, set()), by_month.get(before, set())
        if now or prev:
            out.append((month, len(now), len(now & prev), len(now - prev), len(prev - now)))
    return out


def test_shortlist_churn_matches_plain_set_comparison(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    history = jobs.discovery_rank_history(spark, data_dir).cache()
    rows = [(r.as_of, r.channel_name, r.channel_id) for r in history.collect()]
    got = backfill.shortlist_churn(history, FIRST, LAST).collect()
    want = _plain_churn(rows, FIRST, LAST)
    assert diff_rows(got, want) is None, diff_rows(got, want)


def test_shortlist_churn_counts_a_month_that_empties(spark):
    # Made-up history: March keeps one channel and adds one, April is empty.
    schema = "as_of date, rank bigint, channel_name string, channel_id string, appearances bigint, final_score double"
    rows = [
        (dt.date(2025, 2, 1), 1, "a", "1", 3, 0.5),
        (dt.date(2025, 2, 1), 2, "b", "2", 2, 0.4),
        (dt.date(2025, 3, 1), 1, "a", "1", 4, 0.6),
        (dt.date(2025, 3, 1), 2, "c", "3", 1, 0.1),
    ]
    history = spark.createDataFrame(rows, schema)
    got = backfill.shortlist_churn(history, dt.date(2025, 2, 1), dt.date(2025, 5, 1)).collect()
    want = [(dt.date(2025, 3, 1), 2, 1, 1, 1), (dt.date(2025, 4, 1), 0, 0, 0, 2)]
    assert diff_rows(got, want) is None, diff_rows(got, want)
