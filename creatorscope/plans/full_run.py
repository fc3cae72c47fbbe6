"""The whole discovery as a restartable batch run that writes every stage table.

Stages, in order, each written as a Parquet table under the output folder:

1. ``hits``, ``web_requests``, ``web_results``: the parsed response logs.
2. ``channel_candidates``: channel discovery.
3. ``profiles_found``: profile links of the best candidate names.
4. ``posts_raw`` and ``authors_ranked``: post-author discovery.
5. ``final_ranked_candidates``: the cross-source merge.

Later stages read the written tables, which cuts lineage (an executor lost
late in the run never recomputes the parsing) and lets parsed logs be
reused by several stages. A stage whose table was completely written
(Spark's ``_SUCCESS`` marker) is skipped, so a stopped run resumes where it
stopped; a half-written table is overwritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorscope import config
from creatorscope.operators import discovery, latest, linking, ranking, search
from creatorscope.plans import pipelines
from creatorscope.sources import responses
from creatorscope.sources.tables import Tables
from creatorscope.streaming.tables import FileSystem

STAGES = (
    "hits",
    "web_requests",
    "web_results",
    "channel_candidates",
    "profiles_found",
    "posts_raw",
    "authors_ranked",
    "final_ranked_candidates",
)


class StageWriter:
    """Writes stage tables once and reads them back."""

    def __init__(self, spark: SparkSession, out_root: str):
        self.spark = spark
        self.root = out_root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def done(self, name: str) -> bool:
        return self.fs.exists(f"{self.path(name)}/_SUCCESS")

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if not self.done(name):
            build().write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))


def rank_creators(
    spark: SparkSession, tables: Tables, out_root: str, as_of: dt.date = config.AS_OF
) -> dict[str, DataFrame]:
    """Run (or resume) all stages; returns every stage table as written."""
    w = StageWriter(spark, out_root)
    hits = w.stage("hits", lambda: responses.video_search_hits(tables.video_search_log))
    requests = w.stage("web_requests", lambda: responses.web_search_requests(tables.web_search_log))
    results = w.stage("web_results", lambda: responses.web_search_results(requests))
    inputs = pipelines.DiscoveryInputs(tables.video_search_log, tables.channel_stat_log, tables.videos, tables.video_stats)
    candidates = w.stage("channel_candidates", lambda: pipelines.discover_channels(inputs, as_of, hits=hits))
    profiles = w.stage(
        "profiles_found",
        lambda: pipelines.bridge_profiles(candidates, requests, keep_rank=True),
    )
    posts = w.stage("posts_raw", lambda: discovery.post_hits(results))
    authors = w.stage("authors_ranked", lambda: discovery.rank_authors(discovery.author_frequency(posts)))
    final = w.stage(
        "final_ranked_candidates",
        lambda: pipelines.merge_and_rank(candidates, profiles.drop("rank"), authors),
    )
    return {
        "hits": hits,
        "web_requests": requests,
        "web_results": results,
        "channel_candidates": candidates.orderBy(*ranking.score_order()),
        "profiles_found": profiles.orderBy("rank").drop("rank"),
        "posts_raw": posts.select("author", "url", "title", "snippet", "query"),
        "authors_ranked": authors.orderBy(F.col("appearances").desc(), F.col("author").asc()),
        "final_ranked_candidates": final.orderBy(*ranking.combined_order()),
    }


def rank_creators_from_catalogue(
    spark: SparkSession, tables: Tables, out_root: str, as_of: dt.date = config.AS_OF
) -> dict[str, DataFrame]:
    """The same run for users without collected search responses.

    The topic queries search the stored catalogue and the crawled pages
    instead; writing and resuming work as in :func:`rank_creators`.
    """
    w = StageWriter(spark, out_root)
    # A local search answers each query once, so there is no request to tell apart.
    once = F.lit(0).cast("long")
    inputs = pipelines.DiscoveryInputs(None, tables.channel_stat_log, tables.videos, tables.video_stats)

    def found_videos() -> DataFrame:
        catalog = latest.upsert_video_catalog(tables.videos, ["channel_id", "published_at"])
        return search.keyword_video_search(catalog, tables.topic_queries).withColumn("request_id", once)

    def found_profiles() -> DataFrame:
        names = ranking.bridge_candidates(candidates)
        pages = search.profile_page_search(names, tables.web_pages).where(F.col("url").contains(config.PROFILE_MARKER))
        first = pages.groupBy("name").agg(F.min(F.struct("position", "url", "snippet")).alias("_p"))
        matches = first.select("name", F.col("_p.url").alias("linkedin_url"), F.col("_p.snippet").alias("snippet"))
        return linking.attach_profiles(names, matches).select("rank", "name", "linkedin_url", "snippet")

    def found_posts() -> DataFrame:
        pages = search.site_phrase_search(tables.web_pages, tables.topic_queries)
        return discovery.post_hits(pages.withColumns({"kind": F.lit("posts"), "request_id": once}))

    hits = w.stage("hits", found_videos)
    candidates = w.stage("channel_candidates", lambda: pipelines.discover_channels(inputs, as_of, hits=hits))
    profiles = w.stage("profiles_found", found_profiles)
    posts = w.stage("posts_raw", found_posts)
    authors = w.stage("authors_ranked", lambda: discovery.rank_authors(discovery.author_frequency(posts)))
    final = w.stage(
        "final_ranked_candidates", lambda: pipelines.merge_and_rank(candidates, profiles.drop("rank"), authors)
    )
    return {
        "hits": hits,
        "channel_candidates": candidates.orderBy(*ranking.score_order()),
        "profiles_found": profiles.orderBy("rank").drop("rank"),
        "posts_raw": posts,
        "authors_ranked": discovery.rank_authors(authors),
        "final_ranked_candidates": final.orderBy(*ranking.combined_order()),
    }
