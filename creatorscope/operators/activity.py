"""Channel activity features from the catalogue and statistics snapshots.

Uploads are one row per ``(channel_id, video_id)`` of the catalogue, dated by
the UTC date of the video's greatest ``published_at``. The newest few per
channel (on any topic, of any age) drive three features: mean recent views,
days since the last upload and the mean gap between uploads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorscope import config
from creatorscope.session import materialise
from creatorscope.functions.text import utc_date
from creatorscope.operators.latest import upsert_video_stats

ACTIVITY_COLUMNS = ["channel_id", "n_recent", "avg_recent_views", "days_since_last_upload", "posting_cadence_days"]
ENRICHED_COLUMNS = [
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
]


def uploads(videos: DataFrame) -> DataFrame:
    """One row per ``(channel_id, video_id)`` with its ``upload_date``.

    Re-ingests of a video collapse here; ``max`` combines on the map side.
    """
    return videos.groupBy("channel_id", "video_id").agg(utc_date(F.max("published_at")).alias("upload_date"))


def recent_uploads(uploads_df: DataFrame, n: int | None = config.RECENT_UPLOADS) -> DataFrame:
    """The newest ``n`` uploads per channel, ties to the lower video id.

    ``rn`` is the 1-based rank. The rank filter is planned as a
    ``WindowGroupLimit`` before and after the shuffle, so even the busiest
    channel sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy("channel_id").orderBy(F.col("upload_date").desc(), F.col("video_id").asc())
    ranked = uploads_df.withColumn("rn", F.row_number().over(w).cast("long"))
    if n is not None:
        ranked = ranked.where(F.col("rn") <= n)
    return ranked.select("channel_id", "rn", "video_id", "upload_date")


def upload_gaps(recent: DataFrame) -> DataFrame:
    """Days from each recent upload to the next older one (``m`` uploads, ``m-1`` rows)."""
    w = Window.partitionBy("channel_id").orderBy("rn")
    gaps = recent.withColumn("gap_days", F.datediff("upload_date", F.lead("upload_date").over(w)).cast("long"))
    return gaps.where(F.col("gap_days").isNotNull()).select("channel_id", "rn", "gap_days")


def recent_upload_lists(recent: DataFrame) -> DataFrame:
    """Per channel, comma-joined ids and the date list of its recent uploads, newest first."""
    ordered = F.array_sort(F.collect_list(F.struct("rn", "video_id", "upload_date")))
    return recent.groupBy("channel_id").agg(ordered.alias("_u")).select(
        "channel_id",
        F.array_join(F.transform("_u", lambda s: s.getField("video_id")), ",").alias("video_ids"),
        F.transform("_u", lambda s: s.getField("upload_date")).alias("upload_dates"),
    )


def recent_video_views(recent: DataFrame, current_stats: DataFrame) -> DataFrame:
    """View counts of the recent uploads that have a current statistics row.

    Videos without a row are absent; a hidden (NULL) count reads as 0.
    """
    views = current_stats.select("video_id", F.coalesce("view_count", F.lit(0).cast("long")).alias("view_count"))
    return recent.join(views, "video_id", "inner").select("channel_id", "rn", "video_id", "upload_date", "view_count")


def channel_activity(recent: DataFrame, current_stats: DataFrame, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Activity features per channel with recent uploads.

    - ``avg_recent_views``: mean view count over recent videos that have a
      statistics row (NULL count read as 0); 0.0 when none has one.
    - ``days_since_last_upload``: days from the newest upload to ``as_of``.
    - ``posting_cadence_days``: ``(newest - oldest) / (count - 1)``, which is
      the mean gap because the gaps telescope; 999.0 below two uploads.
    """
    views = recent_video_views(recent, current_stats).groupBy("channel_id").agg(
        F.avg("view_count").alias("avg_views")
    )
    dates = recent.groupBy("channel_id").agg(
        F.count("*").alias("n_recent"),
        F.max("upload_date").alias("newest"),
        F.min("upload_date").alias("oldest"),
    )
    n = F.col("n_recent")
    cadence = F.when(n < 2, F.lit(config.NO_CADENCE_DAYS)).otherwise(
        F.datediff("newest", "oldest").cast("double") / (n - 1).cast("double")
    )
    return dates.join(views, "channel_id", "left").select(
        "channel_id",
        n.cast("long").alias("n_recent"),
        F.coalesce("avg_views", F.lit(0.0)).alias("avg_recent_views"),
        F.datediff(F.lit(as_of), F.col("newest")).cast("long").alias("days_since_last_upload"),
        cadence.alias("posting_cadence_days"),
    )


def catalogue_activity(
    videos: DataFrame,
    video_stats: DataFrame,
    as_of: dt.date = config.AS_OF,
    channels: DataFrame | None = None,
    n: int | None = config.RECENT_UPLOADS,
) -> DataFrame:
    """Activity features straight from the catalogue and the snapshots.

    When ``channels`` (a DataFrame with ``channel_id``) is given, the
    catalogue is semi-joined to it first, and the snapshots to the few
    recent video ids, so only the needed rows are aggregated. Catalyst picks
    a broadcast for those semi-joins when the key side is small, and a
    shuffle join otherwise.
    """
    if channels is not None:
        videos = videos.join(channels.select("channel_id").distinct(), "channel_id", "left_semi")
    recent = recent_uploads(uploads(videos), n)
    if channels is not None:
        video_stats = video_stats.join(recent.select("video_id"), "video_id", "left_semi")
    return channel_activity(recent, upsert_video_stats(video_stats), as_of)


def shortlist_activity(
    videos: DataFrame,
    video_stats: DataFrame,
    channel_ids: list[str],
    as_of: dt.date = config.AS_OF,
    n: int = config.RECENT_UPLOADS,
) -> DataFrame:
    """Activity features of a few known channels, reading only their rows.

    ``channel_ids`` is a short list (a shortlist's ids). It becomes an ``IN``
    filter that reaches the catalogue scan, so Parquet skips row groups
    whose id range misses every channel. The newest uploads (at most
    ``n`` per channel) are computed once and stored, and their video ids
    filter the snapshot scan the same way.
    """
    ids = [c for c in channel_ids if c is not None]
    mine = videos.where(F.col("channel_id").isin(ids))
    bound = len(ids) * n
    recent = materialise(recent_uploads(uploads(mine), n), "recent_uploads")
    video_ids = [r.video_id for r in recent.select("video_id").distinct().collect()]
    snapshots = video_stats.where(F.col("video_id").isin(video_ids))
    return channel_activity(recent, upsert_video_stats(snapshots), as_of)


def enrich_channels(candidates: DataFrame, channel_stats: DataFrame, activity: DataFrame) -> DataFrame:
    """Attach audience and activity features to channel roll-up rows.

    One output row per candidate row. A channel missing from the statistics
    gets 0 subscribers and 0 videos; one without uploads gets 0.0 mean
    views, 9999 days since the last upload and a 999.0-day cadence.
    """
    stats = channel_stats.select("channel_id", "subscriber_count", "video_count")
    act = activity.select("channel_id", "avg_recent_views", "days_since_last_upload", "posting_cadence_days")
    joined = candidates.join(stats, "channel_id", "left").join(act, "channel_id", "left")
    return joined.select(
        "channel_name",
        "channel_id",
        "appearances",
        "latest_video",
        "sample_titles",
        "matched_queries",
        F.coalesce("subscriber_count", F.lit(0).cast("long")).alias("subscriber_count"),
        F.coalesce("video_count", F.lit(0).cast("long")).alias("video_count"),
        F.coalesce("avg_recent_views", F.lit(0.0)).alias("avg_recent_views"),
        F.coalesce("days_since_last_upload", F.lit(config.NO_UPLOAD_DAYS).cast("long")).alias(
            "days_since_last_upload"
        ),
        F.coalesce("posting_cadence_days", F.lit(config.NO_CADENCE_DAYS)).alias("posting_cadence_days"),
    )
