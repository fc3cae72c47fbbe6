"""Approximate reports stay within their stated error of an exact count."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from creatorscope.operators import approx, discovery, latest
from creatorscope.sources import responses
from creatorscope.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_videos_within_five_percent(tables):
    hits = responses.video_search_hits(tables.video_search_log)
    exact = hits.where(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(
        F.count_distinct("video_id").alias("exact")
    )
    est = approx.approx_distinct_videos_per_channel(hits)
    rows = est.join(exact, "channel_id", "full").collect()
    assert all(r.distinct_videos is not None and r.exact is not None for r in rows)
    close = sum(abs(r.distinct_videos - r.exact) <= 0.05 * r.exact for r in rows)
    assert close >= 0.95 * len(rows)
    assert all(r.distinct_videos >= 1 for r in rows if r.exact >= 1)


def test_view_quantiles_rank_within_one_percent(tables):
    current = latest.upsert_video_stats(tables.video_stats)
    q = {r.channel_id: r for r in approx.approx_view_quantiles(current).collect()}
    views = (
        current.where(F.col("view_count").isNotNull())
        .groupBy("channel_id")
        .agg(F.sort_array(F.collect_list("view_count")).alias("v"))
        .collect()
    )
    assert len(views) == len(q)
    for r in views:
        n, got = len(r.v), q[r.channel_id]
        assert got.n == n
        slack = max(1, int(0.01 * n))
        for p, value in ((0.5, got.p50), (0.9, got.p90)):
            target = p * n
            ranks = [i + 1 for i, x in enumerate(r.v) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack + 1


def test_top_channels_threshold(tables):
    hits = responses.video_search_hits(tables.video_search_log).where(F.col("channel_id").isNotNull())
    n = hits.count()
    exact = {r.channel_id: r["count"] for r in hits.groupBy("channel_id").count().collect()}
    got = {r.channel_id: r.est_hits for r in approx.approx_top_channels(hits).collect()}
    assert {c for c, k in exact.items() if k >= 0.005 * n} <= set(got)
    assert all(exact[c] >= 0.004 * n for c in got)
    assert all(abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_distinct_authors_per_query(tables):
    posts = discovery.post_hits(responses.web_search_hits(tables.web_search_log))
    exact = {r.query_idx: r.n for r in posts.groupBy("query_idx").agg(F.count_distinct("author").alias("n")).collect()}
    got = {r.query_idx: r.authors for r in approx.approx_distinct_authors_per_query(posts).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert abs(got[k] - e) <= (0.05 * e if e >= 100 else 5)
