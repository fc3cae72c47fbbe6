"""Rank changes between two discovery runs, against a plain comparison of both runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creatorscope.operators import ranking
from creatorscope.plans import jobs, pipelines
from creatorscope.sources.tables import Tables
from tests.compare import diff_rows


def _ranks(rows):
    return {(r.channel_name, r.channel_id): (i + 1, r.final_score) for i, r in enumerate(rows)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rank_changes_match_a_plain_comparison(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    inputs = jobs._inputs(Tables(spark, data_dir))
    instant = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    before = _ranks(pipelines.discover_channels(pipelines.visible_before(inputs, instant), as_of=instant.date()).collect())
    after = _ranks(pipelines.discover_channels(inputs).collect())
    want = []
    for key in set(before) | set(after):
        rb, sb = before.get(key, (None, None))
        ra, sa = after.get(key, (None, None))
        if rb is None:
            status = "entered"
        elif ra is None:
            status = "left"
        else:
            status = "up" if ra < rb else "down" if ra > rb else "same"
        change = rb - ra if rb is not None and ra is not None else None
        want.append((*key, rb, ra, change, sb, sa, status))
    got = jobs.candidate_rank_changes(spark, data_dir).collect()
    assert diff_rows(got, want) is None, diff_rows(got, want)


def test_point_in_time_discovery_is_the_backfill_month(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    month = jobs.discovery_rank_history(spark, data_dir).where(F.col("as_of") == F.lit(dt.date(2026, 1, 1)))
    want = month.orderBy("rank").select("channel_name", "channel_id", "appearances", "final_score").collect()
    got = jobs.point_in_time_discovery(spark, data_dir).select("channel_name", "channel_id", "appearances", "final_score")
    assert diff_rows(got.collect(), want, ordered=True) is None


def test_channel_with_null_title_is_one_channel(spark):
    schema = "channel_name string, channel_id string, final_score double"
    before = spark.createDataFrame([(None, "c1", 0.9), ("b", "c2", 0.5), ("gone", "c4", 0.2)], schema)
    after = spark.createDataFrame([(None, "c1", 0.4), ("b", "c2", 0.8), ("n", "c3", 0.1)], schema)
    got = ranking.rank_changes(before, after).collect()
    want = [
        (None, "c1", 1, 2, -1, 0.9, 0.4, "down"),
        ("b", "c2", 2, 1, 1, 0.5, 0.8, "up"),
        ("n", "c3", None, 3, None, None, 0.1, "entered"),
        ("gone", "c4", 3, None, None, 0.2, None, "left"),
    ]
    assert diff_rows(got, want) is None, diff_rows(got, want)
