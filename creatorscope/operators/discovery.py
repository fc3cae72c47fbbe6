"""Roll-ups of search hits: channel appearances and post authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorscope import config
from creatorscope.functions.text import extract_author

ARRIVAL_ORDER = ["query_idx", "request_id", "position"]

CHANNEL_KEY = ["channel_name", "channel_id"]
APPEARANCE_COLUMNS = ["channel_name", "channel_id", "appearances", "latest_video", "sample_titles", "matched_queries"]
POST_COLUMNS = ["author", "url", "title", "snippet", "query", "query_idx", "request_id", "position"]


def first_n_joined(
    df: DataFrame, keys: list[str], order: list[str], value: str, n: int | None, sep: str = " | "
) -> DataFrame:
    """Per key, the ``value`` of the first ``n`` rows by ``order``, joined by ``sep``.

    Repeats are kept and NULL values are skipped when joining. The rank
    filter becomes a ``WindowGroupLimit`` that also runs before the shuffle,
    so a hot key sends at most ``n`` rows per input partition, never its
    whole group. ``n=None`` keeps every row.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.select(*keys, *order, value).withColumn("_rn", F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col("_rn") <= n)
    joined = F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", value))), lambda s: s.getField(value)), sep
    )
    return ranked.groupBy(*keys).agg(joined.alias(f"{value}_joined"))


def channel_appearances(hits: DataFrame, sample_n: int | None = config.SAMPLE_TITLES) -> DataFrame:
    """Roll topic-search hits up per ``(channel_name, channel_id)`` as exact text.

    - ``appearances``: hits with a video id, repeats included (a video found
      by several requests counts each time).
    - ``latest_video``: newest ``published_at`` among the group's hits.
    - ``sample_titles``: titles of the first ``sample_n`` hits in arrival
      order ``(query_idx, request_id, position)``, joined by ``' | '``.
    - ``matched_queries``: distinct query strings, sorted, joined by ``', '``.

    Hits with a NULL name or id are dropped before grouping. Count, max and
    the bounded query set combine on the map side; the sample comes from a
    bounded per-key top-n. Both sides are hash-partitioned on the channel key,
    so joining them adds no exchange.
    """
    keyed = hits.where(F.col("channel_name").isNotNull() & F.col("channel_id").isNotNull())
    counts = keyed.groupBy(*CHANNEL_KEY).agg(
        F.count("video_id").alias("appearances"),
        F.max("published_at").alias("latest_video"),
        F.array_join(F.array_sort(F.collect_set("query")), ", ").alias("matched_queries"),
    )
    samples = first_n_joined(keyed, CHANNEL_KEY, ARRIVAL_ORDER, "video_title", sample_n).withColumnRenamed(
        "video_title_joined", "sample_titles"
    )
    return counts.join(samples, CHANNEL_KEY, "left").select(*APPEARANCE_COLUMNS)


def post_hits(results: DataFrame, *more: str) -> DataFrame:
    """The raw posts table: every post-search result with its derived author.

    Nothing is dropped, not even an empty URL. ``query_idx``, ``request_id``
    and ``position`` record arrival order. ``more`` names further columns to keep.
    """
    columns = ["url", "title", "snippet", "query", "query_idx", "request_id", "position", *more]
    return results.where(F.col("kind") == "posts").select(extract_author("url").alias("author"), *columns)


def author_frequency(posts: DataFrame, sample_n: int | None = config.AUTHOR_SAMPLE_TITLES) -> DataFrame:
    """Per author string: appearances (results with a URL) and a title sample.

    ``'Unknown'`` and ``''`` are ordinary groups. The sample is the titles of
    the author's first ``sample_n`` results in arrival order.
    """
    counts = posts.groupBy("author").agg(F.count("url").alias("appearances"))
    samples = first_n_joined(posts, ["author"], ARRIVAL_ORDER, "title", sample_n).withColumnRenamed(
        "title_joined", "sample"
    )
    return counts.join(samples, ["author"], "left").select(
        "author", "appearances", F.coalesce(F.col("sample"), F.lit("")).alias("sample")
    )


def rank_authors(authors: DataFrame) -> DataFrame:
    """All authors by appearances descending, then author ascending (binary)."""
    return authors.orderBy(F.col("appearances").desc(), F.col("author").asc())
