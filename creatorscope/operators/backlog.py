"""Which lookups are still to be requested for the channels the searches found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorscope.operators import activity
from creatorscope.session import materialise
from creatorscope.sources import responses


def collection_backlog(
    hits: DataFrame, channel_stat_log: DataFrame, videos: DataFrame, video_stats: DataFrame, web_search_log: DataFrame
) -> DataFrame:
    """One row per ``lookup`` and ``target`` that has no usable answer yet.

    The ranking fills missing answers with defaults, so this is what to
    collect next, with the appearances that wait for it:

    - ``channel_stats``: found channels without a parsed statistics response;
    - ``uploads``: found channels without a video in the catalogue;
    - ``video_stats``: recent uploads of found channels without a snapshot;
    - ``profile``: found names without a parsed profile search.

    An answer that holds no results is an answer.
    """
    found = hits.where(F.col("channel_name").isNotNull() & F.col("channel_id").isNotNull())
    found = materialise(found.groupBy("channel_name", "channel_id").agg(F.count("video_id").alias("appearances")), "found")
    by_id = found.groupBy("channel_id").agg(F.sum("appearances").alias("appearances"))
    by_name = found.groupBy("channel_name").agg(F.sum("appearances").alias("appearances"))

    stats = responses.channel_stat_responses(channel_stat_log, dedupe=False).select("channel_id")
    mine = videos.join(by_id.select("channel_id"), "channel_id", "left_semi")
    recent = activity.recent_uploads(activity.uploads(mine)).join(by_id, "channel_id")
    by_video = recent.groupBy("video_id").agg(F.sum("appearances").alias("appearances"))
    profile_searches = responses.web_search_requests(web_search_log.where(F.col("kind") == "profile"), dedupe=False)
    searched = profile_searches.select(F.col("name").alias("channel_name"))

    def missing(lookup: str, wanted: DataFrame, answered: DataFrame) -> DataFrame:
        key = answered.columns[0]
        left = wanted.join(answered, key, "left_anti")
        return left.select(F.lit(lookup).alias("lookup"), F.col(key).alias("target"), "appearances")

    return (
        missing("channel_stats", by_id, stats)
        .unionByName(missing("uploads", by_id, videos.select("channel_id")))
        .unionByName(missing("video_stats", by_video, video_stats.select("video_id")))
        .unionByName(missing("profile", by_name, searched))
    )
