"""Incremental runs that keep written tables current as the inputs grow.

:func:`incremental_search_ingest` appends the hits of requests not seen
before, keyed by ``request_id``. :func:`refresh_discovery` keeps mergeable
summaries (channel roll-up, latest statistics, uploads, current video
statistics) up to date from file streams that remember which input files
they have processed, then recomputes only the small candidates table from
the summaries.

Every run commits atomically (manifests and commit markers written last)
and is idempotent: rerunning after a stop redoes the unfinished run only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorscope import config
from creatorscope.functions.text import utc_date
from creatorscope.operators import activity, discovery, latest, ranking
from creatorscope.sources import responses
from creatorscope.streaming import jobs as streams
from creatorscope.streaming.tables import KeyedTable, RunTable

REQUEST_SCHEMA = T.StructType([T.StructField("request_id", T.LongType())])


def ingest_requests(
    spark: SparkSession, log: DataFrame, root: str, parse: Callable[[DataFrame], DataFrame], bad: Callable[[DataFrame], DataFrame]
) -> RunTable:
    """Append what requests not ingested by an earlier run hold.

    The record of ingested request ids, the parsed ``rows`` and the
    ``quarantine`` of unusable requests are written under the same run id and
    published by one commit marker, so a stopped run leaves nothing visible and
    its rerun rewrites the same folders. Requests replayed later, with a newer
    arrival, are recognised by id.
    """
    runs = RunTable(spark, root)
    run_id = runs.next_run()
    seen = runs.read("requests", REQUEST_SCHEMA)
    # The new ids are settled without the bodies, and only their bodies are read.
    runs.write("requests", log.select(F.col("request_id").cast("long")).distinct().join(seen, "request_id", "left_anti"), run_id)
    new = log.join(runs.read_run("requests", REQUEST_SCHEMA, run_id), "request_id", "left_semi")
    runs.write("rows", parse(new), run_id)
    runs.write("quarantine", bad(new), run_id)
    runs.commit(run_id)
    return runs


def incremental_search_ingest(spark: SparkSession, log: DataFrame, root: str) -> RunTable:
    """Append the topic-search hits of requests not ingested by an earlier run."""
    return ingest_requests(
        spark,
        log,
        root,
        parse=lambda new: responses.video_search_hits(new).select(*responses.HITS_COLUMNS),
        bad=lambda new: responses.quarantine(new, responses.VIDEO_SEARCH_BODY, "items", "video_search_log"),
    )


def read_ingested_hits(runs: RunTable, schema: T.StructType) -> DataFrame:
    return runs.read("rows", schema)


# ------------------------------------------------------------------ discovery

SAMPLE = T.StructType(
    [
        T.StructField("query_idx", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("video_title", T.StringType()),
    ]
)
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("channel_name", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("appearances", T.LongType()),
        T.StructField("latest_video", T.DateType()),
        T.StructField("samples", T.ArrayType(SAMPLE)),
        T.StructField("queries", T.ArrayType(T.StringType())),
    ]
)
UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def rollup_delta(hits: DataFrame, sample_n: int = config.SAMPLE_TITLES) -> DataFrame:
    """Partial channel roll-up of new hits, in the summary's mergeable form.

    Each channel's sample is cut before it is collected, so the busiest
    channel's hits are never gathered.
    """
    keyed = hits.where(F.col("channel_name").isNotNull() & F.col("channel_id").isNotNull())
    counts = keyed.groupBy(*discovery.CHANNEL_KEY).agg(
        F.count("video_id").alias("appearances"),
        F.max("published_at").alias("latest_video"),
        F.array_sort(F.collect_set("query")).alias("queries"),
    )
    arrival = Window.partitionBy(*discovery.CHANNEL_KEY).orderBy(*discovery.ARRIVAL_ORDER)
    first = keyed.withColumn("_rn", F.row_number().over(arrival)).where(F.col("_rn") <= sample_n)
    samples = first.groupBy(*discovery.CHANNEL_KEY).agg(
        F.array_sort(F.collect_list(F.struct(*discovery.ARRIVAL_ORDER, "video_title"))).alias("samples")
    )
    return counts.join(samples, discovery.CHANNEL_KEY)


def combine_rollups(rows: DataFrame, sample_n: int = config.SAMPLE_TITLES) -> DataFrame:
    """Merge partial roll-ups of disjoint sets of requests: counts add, samples keep the first ``n``."""
    return rows.groupBy("channel_name", "channel_id").agg(
        F.sum("appearances").cast("long").alias("appearances"),
        F.max("latest_video").alias("latest_video"),
        F.slice(F.array_sort(F.flatten(F.collect_list("samples"))), 1, sample_n).alias("samples"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("queries")))).alias("queries"),
    )


def combine_uploads(rows: DataFrame) -> DataFrame:
    return rows.groupBy("channel_id", "video_id").agg(F.max("published_at").alias("published_at"))


def rollup_as_appearances(rollup: DataFrame) -> DataFrame:
    titles = F.transform("samples", lambda s: s.getField("video_title"))
    return rollup.select(
        "channel_name",
        "channel_id",
        "appearances",
        "latest_video",
        F.array_join(titles, " | ").alias("sample_titles"),
        F.array_join("queries", ", ").alias("matched_queries"),
    )


class DiscoveryState:
    """Summary tables of an incremental discovery, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, stats_schema: T.StructType, current_schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rollup = KeyedTable(
            spark, f"{self.root}/rollup", ["channel_name", "channel_id"], ROLLUP_SCHEMA, combine=combine_rollups
        )
        self.stats = KeyedTable(spark, f"{self.root}/stats", ["channel_id"], stats_schema, latest.CHANNEL_STATS_ORDER)
        self.uploads = KeyedTable(
            spark, f"{self.root}/uploads", ["channel_id", "video_id"], UPLOAD_SCHEMA, combine=combine_uploads
        )
        self.current = KeyedTable(
            spark, f"{self.root}/current_stats", ["video_id"], current_schema, latest.VIDEO_STATS_ORDER
        )
        self.candidates = RunTable(spark, f"{self.root}/candidates")


def refresh_discovery(
    spark: SparkSession,
    paths: dict[str, str],
    root: str,
    as_of: dt.date = config.AS_OF,
    k: int = config.SHORTLIST_SIZE,
) -> DataFrame:
    """Bring the summaries up to date with new input files, then rewrite the candidates.

    ``paths`` names the ``video_search_log``, ``channel_stat_log``, ``videos``
    and ``video_stats`` locations (folders that grow by new files, or single
    files). Returns the candidates table as committed by this run.
    """
    streams.use_rocksdb_state(spark)
    stats_schema = streams.channel_stats_of(spark.read.parquet(paths["channel_stat_log"])).schema
    current_schema = latest.upsert_video_stats(spark.read.parquet(paths["video_stats"])).schema
    state = DiscoveryState(spark, root, stats_schema, current_schema)
    ck = f"{state.root}/_checkpoints"

    search = streams.distinct_requests(streams.file_stream(spark, paths["video_search_log"]))
    streams.upsert_stream(
        search,
        state.rollup,
        f"{ck}/search",
        transform=lambda b: rollup_delta(responses.video_search_hits(b, dedupe=False)),
    )
    streams.upsert_stream(
        streams.file_stream(spark, paths["channel_stat_log"]),
        state.stats,
        f"{ck}/stats",
        transform=streams.channel_stats_of,
    )
    streams.upsert_stream(
        streams.file_stream(spark, paths["videos"]),
        state.uploads,
        f"{ck}/videos",
        transform=lambda b: combine_uploads(b.select("channel_id", "video_id", "published_at")),
    )
    streams.upsert_stream(streams.file_stream(spark, paths["video_stats"]), state.current, f"{ck}/video_stats")

    shortlist = ranking.shortlist_channels(rollup_as_appearances(state.rollup.read()), k)
    keys = shortlist.select("channel_id").distinct()
    uploads = state.uploads.read().join(keys, "channel_id", "left_semi")
    recent = activity.recent_uploads(uploads.select("channel_id", "video_id", utc_date("published_at").alias("upload_date")))
    current = state.current.read().join(recent.select("video_id"), "video_id", "left_semi")
    act = activity.channel_activity(recent, current, as_of)
    stats = state.stats.read().join(keys, "channel_id", "left_semi")
    scored = ranking.rank_channels(ranking.score_channels(activity.enrich_channels(shortlist, stats, act)))

    run_id = state.candidates.next_run()
    state.candidates.write("table", scored, run_id)
    state.candidates.commit(run_id)
    return current_candidates(state.candidates, scored.schema)


def current_candidates(runs: RunTable, schema: T.StructType) -> DataFrame:
    """The candidates table of the newest committed run, in rank order."""
    done = runs.committed()
    path = f"{runs.root}/table/run={done[-1]}"
    return runs.spark.read.schema(schema).parquet(path).orderBy(*ranking.score_order())
