"""Streaming jobs: file streams over the stored tables, merged per micro-batch.

Every job runs with an ``availableNow`` trigger by default: it processes all
input present at start in micro-batches and stops, which is also how it is
scheduled as an incremental batch job. Passing ``trigger`` keeps it running.

Replays of a collected request (same ``request_id``) are dropped with a
stateful ``dropDuplicates`` that remembers every request id without a
watermark, because a replay may arrive arbitrarily late and a first arrival
must never be dropped for lateness. The RocksDB state store keeps that state
on local disk with checkpointed snapshots, so it can grow past memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creatorscope.functions.text import utc_date
from creatorscope.operators import discovery
from creatorscope.sources import responses
from creatorscope.streaming.tables import FileSystem, KeyedTable, RunTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
BATCH_COLUMN = "updated_batch"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider."""
    try:
        current = spark.conf.get(STATE_STORE_CONF)
    except Exception:
        current = None
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, a glob, or one file of a folder.

    The schema is taken from the Parquet footers once, then fixed, as
    streaming sources require.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(c in path for c in "*?[{") or FileSystem(spark, path).is_dir(path):
        return reader.parquet(path)
    parent = path.rstrip("/").rsplit("/", 1)[0]
    # A one-character class makes the path a glob that matches only this file.
    return reader.option("basePath", parent).parquet(f"{path[:-1]}[{path[-1]}]")


def run(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter``; wait for it when it is ``availableNow``."""
    trigger = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def upsert_stream(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge each micro-batch (after ``transform``) into a keyed table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(transform(batch) if transform else batch, batch_id)

    return run(stream.writeStream.foreachBatch(merge), checkpoint, trigger)


def aggregate_stream(
    aggregated: DataFrame, keys: list[str], table_root: str, checkpoint: str, trigger: dict | None = None
) -> KeyedTable:
    """Keep a streaming aggregation's current values in a keyed table.

    The aggregation runs in update mode: each batch emits the full current
    value of every key it changed, and the newest batch's row wins.
    """
    spark = aggregated.sparkSession
    schema = T.StructType(aggregated.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    table = KeyedTable(spark, table_root, keys, schema, order=[BATCH_COLUMN])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), batch_id)

    run(aggregated.writeStream.outputMode("update").foreachBatch(merge), checkpoint, trigger)
    return table


def distinct_requests(log_stream: DataFrame) -> DataFrame:
    """Each request id once, however often it is replayed."""
    return log_stream.dropDuplicates(["request_id"])


def ingest_search_stream(
    log_stream: DataFrame,
    sink_root: str,
    checkpoint: str,
    parse: Callable[[DataFrame], DataFrame],
    bad: Callable[[DataFrame], DataFrame],
    trigger: dict | None = None,
) -> RunTable:
    """Append parsed rows of new requests to a results table, and bad requests to a quarantine.

    Each micro-batch writes both parts under its batch id and then commits
    them together, so a replayed batch rewrites the same folders.
    """
    sink = RunTable(log_stream.sparkSession, sink_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sink.write("rows", parse(batch), batch_id)
            sink.write("quarantine", bad(batch), batch_id)
            sink.commit(batch_id)
        finally:
            batch.unpersist()

    run(distinct_requests(log_stream).writeStream.foreachBatch(write), checkpoint, trigger)
    return sink


def hits_of(log_batch: DataFrame) -> DataFrame:
    return responses.video_search_hits(log_batch, dedupe=False).select(*responses.HITS_COLUMNS)


def web_results_of(log_batch: DataFrame) -> DataFrame:
    requests = responses.web_search_requests(log_batch, dedupe=False)
    return responses.web_search_results(requests).select(*responses.WEB_RESULT_COLUMNS)


DAILY_HIT_KEYS = ["day", "channel_id", "video_id", "query_idx"]


def daily_video_hits_stream(log_stream: DataFrame) -> DataFrame:
    """Hits per UTC day, channel, video and query.

    A state row is a count, so it stays small however many videos a channel has.
    """
    hits = responses.video_search_hits(distinct_requests(log_stream), dedupe=False)
    return (
        hits.where(F.col("channel_id").isNotNull())
        .groupBy(utc_date("requested_at").alias("day"), "channel_id", "video_id", "query_idx")
        .agg(F.count("*").alias("hits"))
    )


def daily_channel_hits(video_hits: DataFrame) -> DataFrame:
    """Per UTC day and channel: hits, distinct videos and distinct queries, from the stream's table."""
    return video_hits.groupBy("day", "channel_id").agg(
        F.sum("hits").alias("hits"),
        F.count_distinct("video_id").alias("distinct_videos"),
        F.count_distinct("query_idx").alias("queries"),
    )


def channel_appearances_stream(log_stream: DataFrame) -> DataFrame:
    """Per (channel_name, channel_id): appearances and newest hit date."""
    hits = responses.video_search_hits(distinct_requests(log_stream), dedupe=False)
    return (
        hits.where(F.col("channel_name").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy("channel_name", "channel_id")
        .agg(F.count("video_id").alias("appearances"), F.max("published_at").alias("latest_video"))
    )


def author_frequency_stream(log_stream: DataFrame) -> DataFrame:
    """Per post author: results with a URL."""
    requests = responses.web_search_requests(
        distinct_requests(log_stream.where(F.col("kind") == "posts")), dedupe=False
    )
    posts = discovery.post_hits(responses.web_search_results(requests))
    return posts.groupBy("author").agg(F.count("url").alias("appearances"))


def channel_stats_of(log_batch: DataFrame) -> DataFrame:
    return responses.channel_stat_responses(log_batch, dedupe=False).select(*responses.CHANNEL_STATS_COLUMNS)
