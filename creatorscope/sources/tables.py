"""Access to the stored input tables of a discovery run.

A run reads these Parquet tables from one folder:

- ``topic_queries``: the search list (video and post queries).
- ``videos``: the video catalogue as ingested, repeats and re-ingests included.
- ``video_stats``: statistics snapshots per video.
- ``video_view_readings``: daily view counters of closely tracked videos.
- ``channel_stat_log``, ``video_search_log``, ``web_search_log``: collected API
  responses, one row per request with the JSON text in ``body``.
- ``web_pages``: crawled pages for local site and phrase search.
- ``channel_judgements``: reviewers' approvals and rejections of channels.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "topic_queries",
    "videos",
    "video_stats",
    "video_view_readings",
    "channel_stat_log",
    "video_search_log",
    "web_search_log",
    "web_pages",
    "channel_judgements",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass
class Tables:
    """Lazily opened input tables of one folder.

    Each property returns a fresh, lazy DataFrame: nothing is read until an
    action runs, and Catalyst prunes the columns each plan needs.
    """

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def topic_queries(self) -> DataFrame:
        return self.get("topic_queries")

    @property
    def videos(self) -> DataFrame:
        return self.get("videos")

    @property
    def video_stats(self) -> DataFrame:
        return self.get("video_stats")

    @property
    def video_view_readings(self) -> DataFrame:
        return self.get("video_view_readings")

    @property
    def channel_stat_log(self) -> DataFrame:
        return self.get("channel_stat_log")

    @property
    def video_search_log(self) -> DataFrame:
        return self.get("video_search_log")

    @property
    def web_search_log(self) -> DataFrame:
        return self.get("web_search_log")

    @property
    def web_pages(self) -> DataFrame:
        return self.get("web_pages")

    @property
    def channel_judgements(self) -> DataFrame:
        return self.get("channel_judgements")
