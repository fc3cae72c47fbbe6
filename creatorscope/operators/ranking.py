"""Scoring, ordering and top-k cuts of the channel and merged tables.

Every sort has explicit tie-breaks so a cut is deterministic. A global
``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: each
partition keeps its own best ``k`` and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorscope import config
from creatorscope.functions import scoring
from creatorscope.session import materialise

SCORED_COLUMNS = [
    "channel_name",
    "channel_id",
    "appearances",
    "latest_video",
    "sample_titles",
    "matched_queries",
    "subscriber_count",
    "video_count",
    "avg_recent_views",
    "days_since_last_upload",
    "posting_cadence_days",
    "view_sub_ratio",
    "recency",
    "cadence_score",
    "engagement_score",
    "freq_norm",
    "final_score",
    "youtube_url",
]



def shortlist_order() -> list[Column]:
    """Most appearances first, ties by channel name then id (binary)."""
    return [F.col("appearances").desc(), F.col("channel_name").asc(), F.col("channel_id").asc()]


def score_order() -> list[Column]:
    """Best final score first, ties by channel name then id (binary)."""
    return [F.col("final_score").desc(), F.col("channel_name").asc(), F.col("channel_id").asc()]


def combined_order() -> list[Column]:
    """Best combined score first, then name, id, profile link (NULL last), post count."""
    return [
        F.col("combined_score").desc(),
        F.col("channel_name").asc(),
        F.col("channel_id").asc(),
        F.col("linkedin_url").asc_nulls_last(),
        F.col("li_post_appearances").asc(),
    ]

REPORT_COLUMNS = [
    "channel_name",
    "channel_id",
    "final_score",
    "view_sub_ratio",
    "recency",
    "cadence_score",
    "engagement_score",
    "subscriber_count",
]


def top_k(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """Rows in ``order``, cut to the first ``k`` (``None`` keeps all)."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def with_rank(df: DataFrame, order: list[Column], k: int | None, name: str = "rank", base: int = 1) -> DataFrame:
    """Top ``k`` rows in ``order`` with their position (counted from ``base``).

    Ranking happens after the bounded top-k, so the window sees at most
    ``k`` rows. ``None`` ranks every row, in parallel.
    """
    if k is None:
        return global_rank(df, order, name, base)
    cut = top_k(df, order, k)
    return cut.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1 + base).cast("long"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", base: int = 1) -> DataFrame:
    """Every row with its position in a total ``order``, computed in parallel.

    A window without a partition would pull all rows into one task. Instead
    the rows are range-partitioned and sorted within partitions; each row's
    position is its partition's offset (the row counts of the partitions
    before it, a table with one row per partition) plus its place inside the
    partition. The tagged rows are stored once, so the counts and the rows
    come from the same partition ids even if a task is recomputed.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = materialise(tagged, "ranked")
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_pid")
        .count()
        .withColumn("_off", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .select("_pid", "_off")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(offsets, "_pid")
        .withColumn(name, (F.col("_off") + local + F.lit(base)).cast("long"))
        .drop("_pid", "_mid", "_off")
    )


def shortlist_channels(appearances: DataFrame, k: int | None = config.SHORTLIST_SIZE) -> DataFrame:
    """The ``k`` channels with the most appearances (ties by name, then id)."""
    return top_k(appearances, shortlist_order(), k)


def minmax_normalise(df: DataFrame, column: str, out: str) -> DataFrame:
    """``(x - min) / (max - min)`` over the whole input; 0 for a constant column.

    The bounds are scalar subqueries: Spark computes them once, with partial
    aggregation, and inlines the values; no global window and no join.
    """
    bounds = df.select(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    x = F.col(column).cast("double")
    span = (hi - lo).cast("double")
    return df.withColumn(out, F.when(span == 0, F.lit(0.0)).otherwise((x - lo.cast("double")) / span))


def score_channels(enriched: DataFrame, weights: tuple[float, float, float, float] = config.SCORE_WEIGHTS) -> DataFrame:
    """Score every enriched channel row; input columns are carried unchanged.

    Frequency is min-max normalised over the rows given, so a shortlist's
    bounds are the shortlist's own.
    """
    scored = (
        enriched.withColumn("view_sub_ratio", scoring.view_sub_ratio("avg_recent_views", "subscriber_count"))
        .withColumn("recency", scoring.recency_score("days_since_last_upload"))
        .withColumn("cadence_score", scoring.cadence_score("posting_cadence_days"))
        .withColumn("engagement_score", scoring.engagement_score("view_sub_ratio"))
    )
    scored = minmax_normalise(scored, "appearances", "freq_norm")
    return scored.withColumn(
        "final_score", scoring.final_score("freq_norm", "recency", "cadence_score", "engagement_score", weights)
    ).withColumn("youtube_url", scoring.channel_url("channel_id")).select(*SCORED_COLUMNS)


def rank_channels(scored: DataFrame) -> DataFrame:
    """All scored rows by final score descending, then name and id."""
    return scored.orderBy(*score_order())


def bridge_candidates(scored: DataFrame, k: int | None = config.BRIDGE_SIZE) -> DataFrame:
    """The ``k`` best-scoring channel rows as names to look up.

    Names are neither trimmed, case-folded nor deduplicated. ``rank`` is the
    1-based position.
    """
    ranked = with_rank(scored, score_order(), k)
    return ranked.select("rank", F.col("channel_name").alias("name"), "channel_id").orderBy("rank")


def stage_report(
    scored: DataFrame, k: int | None = config.CHANNEL_REPORT_SIZE, columns: list[str] = REPORT_COLUMNS
) -> DataFrame:
    """Narrow leaderboard: the first ``k`` channels with their score components."""
    return top_k(scored, score_order(), k).select(*columns)


FINAL_REPORT_COLUMNS = [
    "channel_name", "combined_score", "final_score", "appearances", "li_post_appearances", "linkedin_url", "latest_video"
]


def final_top_k(merged: DataFrame, k: int | None = config.FINAL_SIZE) -> DataFrame:
    """Best ``k`` merged rows by combined score, with the full tie-break."""
    return top_k(merged, combined_order(), k)


def rank_changes(before: DataFrame, after: DataFrame, k: int | None = config.SHORTLIST_SIZE) -> DataFrame:
    """Compare two scored shortlists by channel: rank and score before and after.

    ``status`` is ``entered`` (only after), ``left`` (only before), ``up``,
    ``down`` or ``same``; ``rank_change`` is ``rank_before - rank_after``.
    Both inputs are bounded shortlists, so their ranking windows are small.
    """
    key = ["channel_name", "channel_id"]
    a = with_rank(before, score_order(), k).select(
        *key, F.col("rank").alias("rank_before"), F.col("final_score").alias("score_before")
    )
    b = with_rank(after, score_order(), k).select(
        *key, F.col("rank").alias("rank_after"), F.col("final_score").alias("score_after")
    )
    rb, ra = F.col("rank_before"), F.col("rank_after")
    status = (
        F.when(rb.isNull(), F.lit("entered"))
        .when(ra.isNull(), F.lit("left"))
        .when(ra < rb, F.lit("up"))
        .when(ra > rb, F.lit("down"))
        .otherwise(F.lit("same"))
    )
    # Null-safe keys: a channel whose title is NULL is still one channel.
    b = b.withColumnRenamed("channel_name", "_name").withColumnRenamed("channel_id", "_id")
    same = a["channel_name"].eqNullSafe(b["_name"]) & a["channel_id"].eqNullSafe(b["_id"])
    return a.join(b, same, "full").select(
        F.coalesce("channel_name", "_name").alias("channel_name"),
        F.coalesce("channel_id", "_id").alias("channel_id"),
        "rank_before", "rank_after", (rb - ra).alias("rank_change"), "score_before", "score_after",
        status.alias("status"),
    )
