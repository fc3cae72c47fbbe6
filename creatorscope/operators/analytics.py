"""Reports over the hits, the catalogue and the statistics.

Each report is one or two aggregations; all of them combine partial
aggregates on the map side, so a hot channel or author never gathers its
raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorscope import config
from creatorscope.functions.text import name_norm, post_slug, profile_slug, utc_date, utc_month
from creatorscope.operators.ranking import with_rank
from creatorscope.sources import responses

_MICROS_PER_DAY = 86_400_000_000


def _elapsed_days(later, earlier):
    """Elapsed time between two timestamps in days, as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(float(_MICROS_PER_DAY))


def request_outcomes(log: DataFrame, schema, array_field: str) -> DataFrame:
    """One row per distinct request with its quarantine reason (NULL when usable)."""
    cols = [c for c in log.columns if c != "body"]
    parsed = responses.parse_body(log, schema)
    return parsed.select(*cols, responses.quarantine_reason(array_field).alias("reason")).dropDuplicates(
        ["request_id"]
    )


def query_yield(log: DataFrame, hits: DataFrame) -> DataFrame:
    """Per topic query: requests, failures, hits, distinct videos and channels.

    ``failed`` counts requests with any quarantine reason; ``query`` is the
    text of the query's smallest request id.
    """
    outcomes = request_outcomes(
        log.select("request_id", "query_idx", "query", "status_code", "body"), responses.VIDEO_SEARCH_BODY, "items"
    )
    per_query = outcomes.groupBy("query_idx").agg(
        F.count("*").alias("requests"),
        F.count("reason").alias("failed"),
        F.min(F.struct("request_id", "query")).getField("query").alias("query"),
    )
    found = hits.groupBy("query_idx").agg(
        F.count("*").alias("hits"),
        F.count_distinct("video_id").alias("distinct_videos"),
        F.count_distinct("channel_id").alias("distinct_channels"),
    )
    zero = F.lit(0).cast("long")
    return per_query.join(found, "query_idx", "left").select(
        F.col("query_idx").cast("long").alias("query_idx"),
        "query",
        "requests",
        "failed",
        F.coalesce("hits", zero).alias("hits"),
        F.coalesce("distinct_videos", zero).alias("distinct_videos"),
        F.coalesce("distinct_channels", zero).alias("distinct_channels"),
    )


def monthly_channel_leaderboard(hits: DataFrame, k: int | None = config.SHORTLIST_SIZE) -> DataFrame:
    """Per UTC month of searching, the ``k`` channels with the most appearances."""
    keyed = hits.where(F.col("channel_name").isNotNull() & F.col("channel_id").isNotNull())
    counts = keyed.groupBy(utc_month("requested_at").alias("month"), "channel_name", "channel_id").agg(
        F.count("video_id").alias("appearances")
    )
    w = Window.partitionBy("month").orderBy(F.col("appearances").desc(), "channel_name", "channel_id")
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("month", "rank", "channel_name", "channel_id", "appearances")


def new_channels_by_month(hits: DataFrame) -> DataFrame:
    """Channels first surfaced in each month, and the running total.

    Months span the collection period, which does not grow with the data,
    so the running total is a window over a few dozen rows.
    """
    first = hits.where(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(F.min("requested_at").alias("t"))
    per_month = first.groupBy(utc_month("t").alias("month")).agg(F.count("*").alias("new_channels"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.withColumn("cumulative_channels", F.sum("new_channels").over(running).cast("long"))


def channel_growth(stat_responses: DataFrame) -> DataFrame:
    """Subscriber change between each channel's first and last usable response."""
    agg = stat_responses.groupBy("channel_id").agg(
        F.count("*").alias("responses"),
        F.min(F.struct("requested_at", "request_id", "subscriber_count")).alias("f"),
        F.max(F.struct("requested_at", "request_id", "subscriber_count")).alias("l"),
    )
    return agg.select(
        "channel_id",
        "responses",
        F.col("f.subscriber_count").alias("first_subscribers"),
        F.col("l.subscriber_count").alias("last_subscribers"),
        (F.col("l.subscriber_count") - F.col("f.subscriber_count")).alias("growth"),
        F.floor(_elapsed_days(F.col("l.requested_at"), F.col("f.requested_at"))).cast("long").alias("days"),
    )


def channel_engagement(current_stats: DataFrame) -> DataFrame:
    """Per channel: totals over the latest snapshot of each video, and rates per view."""
    zero = F.lit(0).cast("long")
    agg = current_stats.groupBy("channel_id").agg(
        F.count("*").alias("videos"),
        F.coalesce(F.sum("view_count"), zero).alias("views"),
        F.coalesce(F.sum("like_count"), zero).alias("likes"),
        F.coalesce(F.sum("comment_count"), zero).alias("comments"),
    )
    views = F.col("views").cast("double")
    return agg.select(
        "channel_id",
        "videos",
        "views",
        "likes",
        "comments",
        F.when(F.col("views") != 0, F.col("likes").cast("double") / views).alias("like_rate"),
        F.when(F.col("views") != 0, F.col("comments").cast("double") / views).alias("comment_rate"),
    )


def duplicate_video_report(videos: DataFrame) -> DataFrame:
    """Videos ingested more than once: exact repeats versus edited re-ingests.

    Identical rows are first combined (NULLs compare equal in grouping), so
    the per-video step sees one row per distinct version.
    """
    versions = videos.groupBy(*videos.columns).agg(F.count("*").alias("_n"))
    per_video = versions.groupBy("video_id").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count("*").alias("distinct_rows"),
        (F.count_distinct("title") > 1).alias("title_changed"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return per_video.where(F.col("rows") > 1)


def late_arrivals(videos: DataFrame, late_days: int = 30) -> DataFrame:
    """Per publication month: rows, rows ingested more than ``late_days`` later, and the longest delay."""
    delay = _elapsed_days(F.col("ingested_at"), F.col("published_at"))
    return videos.groupBy(utc_month("published_at").alias("month")).agg(
        F.count("*").alias("rows"),
        F.count(F.when(delay > float(late_days), 1)).alias("late_rows"),
        F.max(delay.cast("long")).alias("max_delay_days"),
    )


def channel_catalog_share(videos: DataFrame, k: int | None = 100) -> DataFrame:
    """The ``k`` channels with the most distinct videos and their share of the catalogue.

    The catalogue total is a scalar subquery, evaluated once.
    """
    total = videos.select(F.count_distinct("video_id")).scalar()
    per_channel = videos.groupBy("channel_id").agg(F.count_distinct("video_id").alias("videos"))
    order = [F.col("videos").desc(), F.col("channel_id").asc()]
    ranked = with_rank(per_channel, order, k)
    return ranked.select(
        "rank", "channel_id", "videos", (F.col("videos").cast("double") / total.cast("double")).alias("share")
    )


def view_velocity(current_stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Views per day of age for each video's latest snapshot; fastest video per channel.

    Age is the fractional days from publication to capture, at least 1.0.
    Ties go to the lower video id.
    """
    joined = current_stats.where(F.col("view_count").isNotNull()).select("video_id", "captured_at", "view_count").join(
        catalog.select("video_id", "channel_id", "published_at"), "video_id", "inner"
    )
    age = F.greatest(F.lit(1.0), _elapsed_days(F.col("captured_at"), F.col("published_at")))
    scored = joined.withColumn("age_days", age).withColumn(
        "velocity", F.col("view_count").cast("double") / F.col("age_days")
    )
    w = Window.partitionBy("channel_id").orderBy(F.col("velocity").desc(), F.col("video_id").asc())
    return (
        scored.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("channel_id", "video_id", "view_count", "age_days", "velocity")
    )


def query_overlap(hits: DataFrame) -> DataFrame:
    """Overlap of the channel sets found by each pair of topic queries.

    Shared counts come from a join of (query, channel) pairs on the channel;
    per channel it pairs the topic queries that found it, which the fixed
    topic list bounds. The list of all query pairs (including pairs with
    nothing shared) is built from the per-query sizes, one row per query.
    """
    qc = hits.where(F.col("channel_id").isNotNull()).select("query_idx", "channel_id").distinct()
    sizes = qc.groupBy("query_idx").agg(F.count("*").alias("n"))
    a, b = qc.alias("a"), qc.alias("b")
    shared = (
        a.join(b, (F.col("a.channel_id") == F.col("b.channel_id")) & (F.col("a.query_idx") < F.col("b.query_idx")))
        .groupBy(F.col("a.query_idx").alias("q1"), F.col("b.query_idx").alias("q2"))
        .agg(F.count("*").alias("shared"))
    )
    listed = sizes.agg(F.collect_list(F.struct("query_idx", "n")).alias("qs"))
    pairs = (
        listed.select(F.explode("qs").alias("x"), "qs")
        .select("x", F.explode("qs").alias("y"))
        .where(F.col("x.query_idx") < F.col("y.query_idx"))
        .select(
            F.col("x.query_idx").alias("q1"),
            F.col("y.query_idx").alias("q2"),
            F.col("x.n").alias("n1"),
            F.col("y.n").alias("n2"),
        )
    )
    out = pairs.join(shared, ["q1", "q2"], "left").withColumn("shared", F.coalesce("shared", F.lit(0).cast("long")))
    union = F.col("n1") + F.col("n2") - F.col("shared")
    return out.select(
        F.col("q1").cast("long"),
        F.col("q2").cast("long"),
        "shared",
        (F.col("shared").cast("double") / union.cast("double")).alias("jaccard"),
    )


def daily_channel_hits(hits: DataFrame) -> DataFrame:
    """Per UTC day of searching and channel: hits, distinct videos, distinct queries."""
    return (
        hits.where(F.col("channel_id").isNotNull())
        .groupBy(utc_date("requested_at").alias("day"), "channel_id")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("video_id").alias("distinct_videos"),
            F.count_distinct("query_idx").alias("queries"),
        )
    )


def post_query_yield(log: DataFrame, posts: DataFrame) -> DataFrame:
    """Per post query: requests, results, distinct authors, unknown and empty authors."""
    requests = (
        log.where(F.col("kind") == "posts")
        .groupBy(F.col("query_idx").cast("long").alias("query_idx"))
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    results = posts.groupBy("query_idx").agg(
        F.count("*").alias("results"),
        F.count_distinct("author").alias("authors"),
        F.count(F.when(F.col("author") == "Unknown", 1)).alias("unknown"),
        F.count(F.when(F.col("author") == "", 1)).alias("empty"),
    )
    zero = F.lit(0).cast("long")
    return requests.join(results, "query_idx", "left").select(
        "query_idx",
        "requests",
        F.coalesce("results", zero).alias("results"),
        F.coalesce("authors", zero).alias("authors"),
        F.coalesce("unknown", zero).alias("unknown"),
        F.coalesce("empty", zero).alias("empty"),
    )


def name_match_keys(videos: DataFrame, web_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Normalised name keys of channel titles, searched profile names and post authors."""
    names = (
        videos.select(F.lit("channel").alias("source"), F.col("channel_title").alias("name"))
        .unionByName(web_log.where(F.col("kind") == "profile").select(F.lit("profile").alias("source"), "name"))
        .unionByName(posts.select(F.lit("author").alias("source"), F.col("author").alias("name")))
    )
    return names.where(F.col("name").isNotNull()).distinct().withColumn("name_norm", name_norm("name"))


def channel_name_conflicts(videos: DataFrame) -> DataFrame:
    """Channel ids shown under several titles, and name keys shared by several ids."""
    pairs = videos.groupBy("channel_id", "channel_title").agg(F.count("*").alias("_n"))
    by_id = (
        pairs.groupBy("channel_id")
        .agg(F.count("*").alias("n_distinct"), F.sum("_n").cast("long").alias("n_rows"))
        .where(F.col("n_distinct") > 1)
        .select(F.lit("id").alias("kind"), F.col("channel_id").alias("key_value"), "n_distinct", "n_rows")
    )
    by_name = (
        pairs.withColumn("key_value", name_norm("channel_title"))
        .groupBy("key_value")
        .agg(F.count_distinct("channel_id").alias("n_distinct"), F.sum("_n").cast("long").alias("n_rows"))
        .where(F.col("n_distinct") > 1)
        .select(F.lit("name").alias("kind"), "key_value", "n_distinct", "n_rows")
    )
    return by_id.unionByName(by_name)


def author_channel_matches(authors: DataFrame, videos: DataFrame) -> DataFrame:
    """Post authors whose normalised name equals a normalised channel title."""
    named = authors.where(~F.col("author").isin("Unknown", "")).withColumn("name_norm", name_norm("author"))
    titles = videos.select("channel_id", name_norm("channel_title").alias("name_norm")).distinct()
    return named.join(titles, "name_norm", "inner").select("author", "channel_id", "appearances").distinct()


def post_author_profile_pages(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Post authors linked to crawled profile pages by an identical URL slug."""
    slugs = (
        posts.withColumn("slug", post_slug("url"))
        .where(F.col("slug").isNotNull())
        .groupBy("slug")
        .agg(F.count("*").alias("posts"), F.min("author").alias("author"))
    )
    profiles = pages.select(profile_slug("url").alias("slug"), F.col("url").alias("profile_url")).where(
        F.col("slug").isNotNull()
    )
    return slugs.join(profiles, "slug", "inner").select("slug", "author", "profile_url", "posts").distinct()
