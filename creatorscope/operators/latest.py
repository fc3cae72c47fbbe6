"""Latest-version tables: one row per key, chosen by a total order.

These are the batch form of the keyed upsert targets kept by the streaming
jobs. Each rule is a deterministic maximum, so applying rows in any order,
in any grouping, or twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VIDEO_CATALOG_COLUMNS = [
    "video_id",
    "channel_id",
    "channel_title",
    "title",
    "description",
    "published_at",
    "duration_s",
    "tags",
    "default_lang",
    "ingested_at",
]
VIDEO_STATS_COLUMNS = ["video_id", "channel_id", "captured_at", "view_count", "like_count", "comment_count"]
WEB_PAGE_COLUMNS = ["url", "page_id", "title", "snippet", "crawled_at", "lang"]

# Winner order per table, strongest first; NULL ranks lowest in each.
VIDEO_CATALOG_ORDER = ["ingested_at", "title", "channel_title"]
VIDEO_STATS_ORDER = ["captured_at", "view_count", "like_count", "comment_count"]
WEB_PAGE_ORDER = ["crawled_at", "page_id"]
CHANNEL_STATS_ORDER = ["requested_at", "request_id"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` then by all other columns.

    The remaining columns break any tie left by ``order``, which makes the
    choice total: exact repeats collapse and the result does not depend on
    arrival order. ``row_number`` over a window keeps wide rows out of the
    aggregation buffer; the shuffle is on the key only.
    """
    columns = columns or df.columns
    rest = [c for c in columns if c not in keys and c not in order]
    sort: list[Column] = [F.col(c).desc_nulls_last() for c in order]
    sort += [F.col(c).desc_nulls_last() for c in rest if _orderable(df, c)]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.select(*columns).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _orderable(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() not in ("map",)


def upsert_video_catalog(videos: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated catalogue: per video the latest ingested version.

    With ``columns``, only those are read and shuffled besides the key and
    the columns that choose the version.

    Ties on ``ingested_at`` go to the greatest title, then channel title.
    Late rows are applied like any other: only ``ingested_at`` decides.
    """
    wanted = VIDEO_CATALOG_COLUMNS if columns is None else ["video_id", *VIDEO_CATALOG_ORDER, *columns]
    return latest_per_key(videos, ["video_id"], VIDEO_CATALOG_ORDER, list(dict.fromkeys(wanted)))


def upsert_video_stats(video_stats: DataFrame) -> DataFrame:
    """Current statistics per video: the latest snapshot.

    Ties on ``captured_at`` go to the largest view, like, then comment count,
    NULL lowest; NULL counts stay NULL.
    """
    return latest_per_key(video_stats, ["video_id"], VIDEO_STATS_ORDER, VIDEO_STATS_COLUMNS)


def upsert_web_pages(web_pages: DataFrame) -> DataFrame:
    """Latest crawl of each URL (exact text), ties to the larger page id."""
    return latest_per_key(web_pages, ["url"], WEB_PAGE_ORDER, WEB_PAGE_COLUMNS)
