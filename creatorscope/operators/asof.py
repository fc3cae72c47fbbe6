"""Joining each row to what was known at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of a time slice (a day).
SLICE_SECONDS = 86_400


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_at: str, right_at: str, order: list[str], name: str, seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add to each row of ``left`` the latest row of ``right`` with its ``key`` at or before its time.

    The row comes as a struct column ``name``: ``right_at``, then the columns
    ``order``, which also settle ties (greatest first, NULL lowest). It is NULL
    where nothing was known yet or the key is NULL.

    Time is cut into slices, and a key's rows are sorted by time only within a
    slice, so a key with a large share of all rows is spread over many tasks.
    What was known when a slice began is carried over from the slices before,
    of which a key has at most as many as the time span has.
    """
    part = lambda at: F.floor(F.unix_micros(at) / F.lit(seconds * 1_000_000)).alias("_slice")
    state = F.struct(F.col(right_at), *order)
    events = right.where(F.col(key).isNotNull() & F.col(right_at).isNotNull()).select(F.col(key).alias("_key"), part(F.col(right_at)), state.alias("_state"))
    rows = left.where(F.col(key).isNotNull() & F.col(left_at).isNotNull()).select(F.col(key).alias("_key"), part(F.col(left_at)), F.col(left_at).alias("_at"), F.struct(*left.columns).alias("_row"))

    last = events.groupBy("_key", "_slice").agg(F.max("_state").alias("_state"))
    asked = rows.select("_key", "_slice").distinct().select("_key", "_slice", F.lit(True).alias("_asked"))
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.join(asked, ["_key", "_slice"], "full").withColumn("_state", F.max("_state").over(before)).where("_asked and _state is not null")

    nothing: Column = F.lit(None)
    entries = (
        rows.withColumn("_state", nothing)
        .unionByName(events.unionByName(carried.select("_key", "_slice", "_state")).select("*", F.col(f"_state.{right_at}").alias("_at"), nothing.alias("_row")))
    )
    # Of equal times, the events come first.
    so_far = Window.partitionBy("_key", "_slice").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = entries.withColumn("_state", F.max("_state").over(so_far)).where("_row is not null").select("_row.*", F.col("_state").alias(name))
    without = left.where(F.col(key).isNull() | F.col(left_at).isNull()).withColumn(name, nothing)
    return known.unionByName(without)


def hit_time_statistics(hits: DataFrame, channel_stats: DataFrame, video_stats: DataFrame) -> DataFrame:
    """Each topic-search hit with the channel and video statistics known at that moment.

    Nothing collected after the hit changes its row. Statistics not known yet
    are NULL, not 0; a counter absent from a known response is 0.
    """
    hits = hits.select("request_id", "position", "requested_at", "channel_id", "video_id")
    # The response's own id settles ties; the hit has one of the same name.
    channel_stats = channel_stats.select("channel_id", F.col("requested_at").alias("channel_stats_at"), F.col("request_id").alias("response_id"), "subscriber_count", "video_count")
    joined = as_of_join(hits, channel_stats, "channel_id", "requested_at", "channel_stats_at", ["response_id", "subscriber_count", "video_count"], "_channel")
    joined = as_of_join(joined, video_stats, "video_id", "requested_at", "captured_at", ["view_count", "like_count", "comment_count"], "_video")
    return joined.select(
        *hits.columns,
        "_channel.subscriber_count",
        "_channel.video_count",
        "_channel.channel_stats_at",
        "_video.view_count",
        F.col("_video.captured_at").alias("video_stats_at"),
    )
