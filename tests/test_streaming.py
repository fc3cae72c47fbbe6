"""Streams equal their batch jobs whatever the batch boundaries, restarts and replays.

Inputs are split into several files that arrive in separate micro-batches;
the stream is stopped after part of them and restarted from its checkpoint.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from creatorscope.operators import analytics, discovery, latest
from creatorscope.sources import responses
from creatorscope.streaming import jobs as streams
from creatorscope.streaming.tables import KeyedTable
from tests.compare import diff_rows


def split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files in shuffled order; return their folders."""
    shuffled = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    out = []
    for p in range(parts):
        path = f"{folder}/part{p}"
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def arrive(spark, staged: list[str], landing: str, upto: int) -> None:
    """Copy the first ``upto`` staged parts into the landing folder a stream reads."""
    for i, path in enumerate(staged[:upto]):
        target = f"{landing}/p{i}"
        if not os.path.exists(target):
            spark.read.parquet(path).coalesce(1).write.parquet(target)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _run_upsert_in_two_sessions(spark, tmp, source_df, keys, order, transform=None):
    staged = split_into_files(source_df, f"{tmp}/staged", 4)
    landing = f"{tmp}/landing"
    schema = (transform(source_df) if transform else source_df).schema
    table = KeyedTable(spark, f"{tmp}/table", keys, schema, order, buckets=4)
    for upto in (2, 4):
        arrive(spark, staged, landing, upto)
        stream = spark.readStream.schema(source_df.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        streams.upsert_stream(stream, table, f"{tmp}/checkpoint", transform=transform)
    return table


def test_catalog_upsert_stream_equals_batch(spark, odd, tmp_dir):
    videos = spark.read.parquet(f"{odd}/videos.parquet")
    table = _run_upsert_in_two_sessions(spark, tmp_dir, videos, ["video_id"], latest.VIDEO_CATALOG_ORDER)
    assert len(table.committed_batches()) == 4
    assert diff_rows(table.read().collect(), latest.upsert_video_catalog(videos).collect()) is None


def test_stats_upsert_stream_equals_batch(spark, odd, tmp_dir):
    stats = spark.read.parquet(f"{odd}/video_stats.parquet")
    table = _run_upsert_in_two_sessions(spark, tmp_dir, stats, ["video_id"], latest.VIDEO_STATS_ORDER)
    assert diff_rows(table.read().collect(), latest.upsert_video_stats(stats).collect()) is None


def test_keyed_table_merge_is_idempotent(spark, odd, tmp_dir):
    pages = spark.read.parquet(f"{odd}/web_pages.parquet")
    want = latest.upsert_web_pages(pages).collect()
    table = KeyedTable(spark, f"{tmp_dir}/pages", ["url"], latest.upsert_web_pages(pages).schema, latest.WEB_PAGE_ORDER)
    table.merge(pages, 0)
    table.merge(pages, 0)  # a replayed batch id is skipped
    table.merge(pages, 1)  # the same rows again under a new id change nothing
    assert diff_rows(table.read().collect(), want) is None
    older = pages.withColumn("crawled_at", F.col("crawled_at") - F.expr("INTERVAL 1000 DAYS"))
    table.merge(older, 2)  # older crawls never replace newer ones
    assert diff_rows(table.read().collect(), want) is None


def test_channel_stats_stream_equals_batch(spark, odd, tmp_dir):
    log = spark.read.parquet(f"{odd}/channel_stat_log.parquet")
    table = _run_upsert_in_two_sessions(
        spark, tmp_dir, log, ["channel_id"], latest.CHANNEL_STATS_ORDER, transform=streams.channel_stats_of
    )
    want = responses.latest_channel_stats(responses.channel_stat_responses(log))
    assert diff_rows(table.read().collect(), want.select(*responses.CHANNEL_STATS_COLUMNS).collect()) is None


def _log_stream_runs(spark, tmp, log, build):
    """Feed a log in four files, with a restart after two, through ``build``."""
    staged = split_into_files(log.unionByName(log.limit(20)), f"{tmp}/staged", 4)  # replays across files
    landing = f"{tmp}/landing"
    result = None
    for upto in (2, 4):
        arrive(spark, staged, landing, upto)
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        result = build(stream)
    return result


def test_hits_stream_equals_batch_ingest(spark, odd, tmp_dir):
    streams.use_rocksdb_state(spark)
    log = spark.read.parquet(f"{odd}/video_search_log.parquet")

    def build(stream):
        return streams.ingest_search_stream(
            stream,
            f"{tmp_dir}/sink",
            f"{tmp_dir}/checkpoint",
            parse=streams.hits_of,
            bad=lambda b: responses.quarantine(b, responses.VIDEO_SEARCH_BODY, "items", "video_search_log"),
        )

    sink = _log_stream_runs(spark, tmp_dir, log, build)
    got = sink.read("rows", streams.hits_of(log).schema)
    want = responses.video_search_hits(log).select(*responses.HITS_COLUMNS)
    assert diff_rows(got.collect(), want.collect()) is None
    bad = sink.read("quarantine", responses.quarantine(log, responses.VIDEO_SEARCH_BODY, "items", "x").schema)
    assert bad.count() == responses.quarantine(log, responses.VIDEO_SEARCH_BODY, "items", "x").count()


def test_daily_hits_stream_equals_batch(spark, odd, tmp_dir):
    streams.use_rocksdb_state(spark)
    log = spark.read.parquet(f"{odd}/video_search_log.parquet")

    def build(stream):
        return streams.aggregate_stream(
            streams.daily_video_hits_stream(stream), streams.DAILY_HIT_KEYS, f"{tmp_dir}/t", f"{tmp_dir}/c"
        )

    table = _log_stream_runs(spark, tmp_dir, log, build)
    want = analytics.daily_channel_hits(responses.video_search_hits(log))
    assert diff_rows(streams.daily_channel_hits(table.read()).collect(), want.collect()) is None


def test_author_stream_equals_batch(spark, odd, tmp_dir):
    streams.use_rocksdb_state(spark)
    log = spark.read.parquet(f"{odd}/web_search_log.parquet")

    def build(stream):
        return streams.aggregate_stream(streams.author_frequency_stream(stream), ["author"], f"{tmp_dir}/t", f"{tmp_dir}/c")

    table = _log_stream_runs(spark, tmp_dir, log, build)
    posts = discovery.post_hits(responses.web_search_hits(log))
    want = posts.groupBy("author").agg(F.count("url").alias("appearances"))
    assert diff_rows(table.read().drop(streams.BATCH_COLUMN).collect(), want.collect()) is None


def test_keyed_table_keeps_its_number_of_buckets(spark, tmp_dir):
    rows = spark.range(2_000).select("id", F.lit(1).alias("version"))
    KeyedTable(spark, f"{tmp_dir}/t", ["id"], rows.schema, ["version"], buckets=40).merge(rows, 0)
    again = KeyedTable(spark, f"{tmp_dir}/t", ["id"], rows.schema, ["version"], buckets=3)
    again.merge(rows.where("id < 500").withColumn("version", F.lit(2)), 1)
    assert again.buckets == len(again.manifest()) == 40
    assert diff_rows(again.read().groupBy("version").count().collect(), [(1, 1_500), (2, 500)]) is None
