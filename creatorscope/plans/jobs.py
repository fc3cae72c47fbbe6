"""Runnable jobs: each reads the stored tables of one folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and builds
a lazy plan; nothing runs until the caller acts on the result. The folder
holds the Parquet tables described in :mod:`creatorscope.sources.tables`.

Jobs that keep tables take an optional ``root`` folder. Called again with the
same one, they resume a stopped run or add what is new. Without it, the full runs,
streams and incremental jobs start in a new folder under
``spark.checkpoint.dir``, and the ingest, upsert and stage jobs only return their
rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorscope import config, session
from creatorscope.operators import (
    activity,
    analytics,
    approx,
    asof,
    backlog,
    discovery,
    graph,
    growth,
    latest,
    linking,
    matching,
    ranking,
    search,
    standing,
    weights,
)
from creatorscope.plans import backfill, full_run, incremental, pipelines
from creatorscope.sources import csv_io, responses
from creatorscope.sources.tables import Tables, table_path
from creatorscope.streaming import jobs as streams
from creatorscope.streaming.tables import KeyedTable


def _inputs(t: Tables) -> pipelines.DiscoveryInputs:
    return pipelines.DiscoveryInputs(t.video_search_log, t.channel_stat_log, t.videos, t.video_stats)


def _profile_requests(t: Tables) -> DataFrame:
    """The parsed profile searches. Replays are kept; the matching ignores them."""
    return responses.web_search_requests(t.web_search_log.where(F.col("kind") == "profile"), dedupe=False)


def _post_results(t: Tables) -> DataFrame:
    """The results of post searches; the bodies of profile searches are not read."""
    return responses.web_search_hits(t.web_search_log.where(F.col("kind") == "posts"))


def _stage(spark: SparkSession, root: str | None, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A stage's rows, written as table ``name`` under ``root`` unless it is there already."""
    return full_run.StageWriter(spark, root).stage(name, build) if root else build()


def _merged(spark: SparkSession, root: str | None, rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows``, merged into the keyed table under ``root`` if there is one."""
    if not root:
        return rows
    table = KeyedTable(spark, root, keys, rows.schema, order)
    table.merge(rows, max(table.committed_batches(), default=-1) + 1)
    return table.read()


# ---------------------------------------------------------------- ingestion


def _ingested(
    spark: SparkSession, root: str | None, log: DataFrame, parse: Callable[[DataFrame], DataFrame], bad: tuple[T.StructType, str, str]
) -> DataFrame:
    """The parsed ``log``; with a ``root``, its new requests are appended there, unusable ones to ``quarantine``."""
    if not root:
        return parse(log)
    runs = incremental.ingest_requests(spark, log, root, parse, lambda new: responses.quarantine(new, *bad))
    return runs.read("rows", parse(log).schema)


def ingest_video_search_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Topic-search hits: one row per returned video of each usable request."""
    parse = lambda log: responses.video_search_hits(log).select(*responses.HITS_COLUMNS)
    return _ingested(spark, root, Tables(spark, data_dir).video_search_log, parse, (responses.VIDEO_SEARCH_BODY, "items", "video_search_log"))


def ingest_channel_stat_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest usable statistics per channel, absent counters read as 0."""
    parse = lambda log: responses.channel_stat_responses(log, dedupe=False)
    log = Tables(spark, data_dir).channel_stat_log
    return responses.latest_channel_stats(_ingested(spark, root, log, parse, (responses.CHANNEL_STATS_BODY, "items", "channel_stat_log")))


def ingest_web_search_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per organic result of every usable web search."""
    parse = lambda log: responses.web_search_hits(log).select(*responses.WEB_RESULT_COLUMNS)
    return _ingested(spark, root, Tables(spark, data_dir).web_search_log, parse, (responses.WEB_SEARCH_BODY, "organic_results", "web_search_log"))


def quarantine_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable request of the three response logs, with the reason."""
    t = Tables(spark, data_dir)
    return (
        responses.quarantine(t.video_search_log, responses.VIDEO_SEARCH_BODY, "items", "video_search_log")
        .unionByName(
            responses.quarantine(t.channel_stat_log, responses.CHANNEL_STATS_BODY, "items", "channel_stat_log")
        )
        .unionByName(
            responses.quarantine(t.web_search_log, responses.WEB_SEARCH_BODY, "organic_results", "web_search_log")
        )
    )


def channel_stat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable statistics response as one flat row."""
    r = responses.channel_stat_responses(Tables(spark, data_dir).channel_stat_log)
    return r.select(
        "request_id", "channel_id", "requested_at", "has_item", "subscriber_count", "video_count", "channel_views"
    )


def upsert_video_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest statistics snapshot per video."""
    rows = latest.upsert_video_stats(Tables(spark, data_dir).video_stats)
    return _merged(spark, root, rows, ["video_id"], latest.VIDEO_STATS_ORDER)


def upsert_video_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest ingested version of every video."""
    rows = latest.upsert_video_catalog(Tables(spark, data_dir).videos)
    return _merged(spark, root, rows, ["video_id"], latest.VIDEO_CATALOG_ORDER)


def upsert_web_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest crawl of each URL."""
    rows = latest.upsert_web_pages(Tables(spark, data_dir).web_pages)
    return _merged(spark, root, rows, ["url"], latest.WEB_PAGE_ORDER)


# ---------------------------------------------------------------- stage 1


def channel_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel roll-up of topic-search hits."""
    # Counts and samples both read the hits, so they are stored and the log is parsed once.
    hits = session.materialise(responses.video_search_hits(Tables(spark, data_dir).video_search_log), "hits")
    return discovery.channel_appearances(hits)


def shortlist_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most frequent channels, before enrichment."""
    return ranking.shortlist_channels(channel_appearances(spark, data_dir))


def enrich_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience and activity features for every channel roll-up row."""
    return pipelines.enriched_candidates(_inputs(Tables(spark, data_dir)), config.AS_OF, k=None)


def channel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every enriched channel, bounds over all of them."""
    return ranking.score_channels(enrich_channels(spark, data_dir))


def discover_channels(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage 1: shortlist 30 channels, enrich, score, rank."""
    found = _stage(spark, root, "channel_candidates", lambda: pipelines.discover_channels(_inputs(Tables(spark, data_dir))))
    return found.orderBy(*ranking.score_order())


def discover_channels_unlimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 with the shortlist off: every channel scored and ranked."""
    return pipelines.discover_channels(_inputs(Tables(spark, data_dir)), k=None)


def stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 channels with their score components."""
    return ranking.stage_report(discover_channels(spark, data_dir))


def evaluate_channel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each score measure separates the channels reviewers approved from those they rejected."""
    return weights.evaluate_channel_scores(channel_scores(spark, data_dir), Tables(spark, data_dir).channel_judgements)


def learn_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the channel score fitted to the reviewers' latest judgements."""
    judgements = weights.latest_judgements(Tables(spark, data_dir).channel_judgements)
    return weights.fit_score_weights(channel_scores(spark, data_dir), judgements)


def collection_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookups still to be requested for found channels."""
    t = Tables(spark, data_dir)
    hits = responses.video_search_hits(t.video_search_log)
    return backlog.collection_backlog(hits, t.channel_stat_log, t.videos, t.video_stats, t.web_search_log)


# ---------------------------------------------------------------- stage 2


def bridge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 best-scoring channel names to look up."""
    return ranking.bridge_candidates(discover_channels(spark, data_dir))


def profile_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile search strings for the bridge candidates (zero-based rank)."""
    names = ranking.bridge_candidates(discover_channels(spark, data_dir)).withColumn("rank", F.col("rank") - 1)
    return linking.profile_search_requests(names).orderBy("rank")


def profile_link_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile-search results that are personal profile links."""
    return linking.profile_link_filter(responses.web_search_hits(Tables(spark, data_dir).web_search_log))


def first_profile_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """First profile link among the latest top-3 results of every searched name."""
    return linking.first_profile_match(_profile_requests(Tables(spark, data_dir)))


def bridge_profiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage 2: a profile link (or a miss) for each of the 25 best names."""
    requests = _profile_requests(Tables(spark, data_dir))
    build = lambda: pipelines.bridge_profiles(discover_channels(spark, data_dir, root), requests, keep_rank=True)
    return _stage(spark, root, "profiles_found", build).orderBy("rank").drop("rank")


def attach_profiles_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile match for every row of the full scored list."""
    t = Tables(spark, data_dir)
    scored = pipelines.discover_channels(_inputs(t), k=None)
    ranked = ranking.global_rank(scored, ranking.score_order(), base=0).withColumnRenamed("channel_name", "name")
    found = linking.attach_profiles(ranked, linking.first_profile_match(_profile_requests(t)))
    return found.select("rank", "name", "linkedin_url", "snippet")


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bridged candidates received a profile link."""
    p = bridge_profiles(spark, data_dir)
    agg = p.agg(
        F.count("*").alias("candidates"),
        F.count("linkedin_url").alias("with_link"),
        F.count_distinct("linkedin_url").alias("distinct_links"),
    )
    share = F.when(F.col("candidates") == 0, F.lit(0.0)).otherwise(
        F.col("with_link").cast("double") / F.col("candidates").cast("double")
    )
    return agg.select("candidates", "with_link", "distinct_links", share.alias("share"))


# ---------------------------------------------------------------- stage 3


def extract_post_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author derived from every post-search result URL."""
    posts = discovery.post_hits(responses.web_search_hits(Tables(spark, data_dir).web_search_log))
    return posts.select("request_id", "position", "url", "author")


def post_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw posts table."""
    return discovery.post_hits(responses.web_search_hits(Tables(spark, data_dir).web_search_log))


def discover_authors(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage 3: ranked post authors. With a ``root``, the raw posts are written there too."""
    results = _post_results(Tables(spark, data_dir))
    if not root:
        return pipelines.discover_authors(results)[1]
    posts = _stage(spark, root, "posts_raw", lambda: discovery.post_hits(results))
    return discovery.rank_authors(_stage(spark, root, "authors_ranked", lambda: discovery.rank_authors(discovery.author_frequency(posts))))


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The authors with the most post search results, each with sample titles."""
    return discover_authors(spark, data_dir).limit(config.AUTHOR_REPORT_SIZE)


# ---------------------------------------------------------------- stage 4


def join_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates left-joined to the bridged profile links by normalised name."""
    t = Tables(spark, data_dir)
    candidates = pipelines.discover_channels(_inputs(t))
    return linking.join_profiles(candidates, pipelines.bridge_profiles(candidates, _profile_requests(t)))


def join_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile-joined candidates with their post-author appearance counts."""
    return linking.join_post_counts(join_profiles(spark, data_dir), discover_authors(spark, data_dir))


def merge_and_rank(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage 4, the flagship: the 15 best candidates after the cross-source bonus.

    With a ``root``, the tables of all stages are written there or taken from it.
    """

    def build() -> DataFrame:
        candidates = discover_channels(spark, data_dir, root)
        if root:
            profiles = bridge_profiles(spark, data_dir, root)
        else:
            profiles = pipelines.bridge_profiles(candidates, _profile_requests(Tables(spark, data_dir)))
        return pipelines.merge_and_rank(candidates, profiles, discover_authors(spark, data_dir, root))

    return _stage(spark, root, "final_ranked_candidates", build).orderBy(*ranking.combined_order())


def final_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final ranking with only the columns of a report: scores and evidence."""
    return merge_and_rank(spark, data_dir).select(*ranking.FINAL_REPORT_COLUMNS)


def merge_and_rank_unlimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4 with every limit off."""
    t = Tables(spark, data_dir)
    candidates = pipelines.discover_channels(_inputs(t), k=None)
    profiles = linking.first_profile_match(_profile_requests(t))
    authors = discover_authors(spark, data_dir)
    merged = pipelines.merge_candidates(candidates, profiles, authors, bounded=False)
    return ranking.final_top_k(merged, None).select(
        "channel_name",
        "channel_id",
        "final_score",
        "name_norm",
        "linkedin_url",
        "li_post_appearances",
        "has_linkedin",
        "cross_source_bonus",
        "combined_score",
    )


# ---------------------------------------------------------------- activity


def recent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest five uploads of every catalogue channel."""
    return activity.recent_uploads(activity.uploads(Tables(spark, data_dir).videos))


def upload_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive recent uploads."""
    return activity.upload_gaps(recent_uploads(spark, data_dir))


def recent_upload_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-joined ids and date list of each channel's recent uploads."""
    return activity.recent_upload_lists(recent_uploads(spark, data_dir))


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity features of every catalogue channel."""
    t = Tables(spark, data_dir)
    return activity.catalogue_activity(t.videos, t.video_stats, config.AS_OF).select(*activity.ACTIVITY_COLUMNS)


def recent_video_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """View counts of each channel's recent uploads that have statistics."""
    t = Tables(spark, data_dir)
    return activity.recent_video_views(
        activity.recent_uploads(activity.uploads(t.videos)), latest.upsert_video_stats(t.video_stats)
    )


# ---------------------------------------------------------------- search


def published_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue videos published on or after 2024-01-01 (UTC)."""
    videos = Tables(spark, data_dir).videos
    return search.published_after(latest.upsert_video_catalog(videos, ["channel_id", "published_at"]))


def keyword_video_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most relevant recent videos per video topic query."""
    t = Tables(spark, data_dir)
    catalog = latest.upsert_video_catalog(t.videos, ["channel_id", "published_at"])
    return search.keyword_video_search(catalog, t.topic_queries)


def site_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most relevant crawled pages per post query."""
    t = Tables(spark, data_dir)
    return search.site_phrase_search(t.web_pages, t.topic_queries)


def profile_page_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most relevant crawled profile pages per channel title."""
    t = Tables(spark, data_dir)
    return search.profile_page_search(t.videos.select(F.col("channel_title").alias("name")).distinct(), t.web_pages)


# ---------------------------------------------------------------- time travel


def point_in_time_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel discovery as it would have run on 2026-01-01, seeing only older rows."""
    instant = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    inputs = pipelines.visible_before(_inputs(Tables(spark, data_dir)), instant)
    return pipelines.discover_channels(inputs, as_of=instant.date())


# ---------------------------------------------------------------- reports


def query_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic query: requests, failures, hits, distinct videos and channels."""
    log = Tables(spark, data_dir).video_search_log
    return analytics.query_yield(log, responses.video_search_hits(log))


def monthly_channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 channels of each month of searching."""
    return analytics.monthly_channel_leaderboard(responses.video_search_hits(Tables(spark, data_dir).video_search_log))


def new_channels_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels surfaced for the first time in each month."""
    return analytics.new_channels_by_month(responses.video_search_hits(Tables(spark, data_dir).video_search_log))


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber change between first and last usable statistics response."""
    return analytics.channel_growth(responses.channel_stat_responses(Tables(spark, data_dir).channel_stat_log))


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel totals and rates over each video's latest snapshot."""
    return analytics.channel_engagement(latest.upsert_video_stats(Tables(spark, data_dir).video_stats))


def duplicate_video_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos ingested more than once."""
    return analytics.duplicate_video_report(Tables(spark, data_dir).videos)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication month, rows that arrived more than 30 days late."""
    return analytics.late_arrivals(Tables(spark, data_dir).videos)


def channel_catalog_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 channels with the most distinct videos and their share."""
    return analytics.channel_catalog_share(Tables(spark, data_dir).videos)


def view_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest-growing video per channel by views per day of age."""
    t = Tables(spark, data_dir)
    catalog = latest.upsert_video_catalog(t.videos, ["channel_id", "published_at"])
    return analytics.view_velocity(latest.upsert_video_stats(t.video_stats), catalog)


def query_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of channel sets between pairs of topic queries."""
    return analytics.query_overlap(responses.video_search_hits(Tables(spark, data_dir).video_search_log))


def daily_channel_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per channel per day of searching."""
    return analytics.daily_channel_hits(responses.video_search_hits(Tables(spark, data_dir).video_search_log))


def post_query_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post query: requests, results, authors, unknown and empty authors."""
    log = Tables(spark, data_dir).web_search_log
    return analytics.post_query_yield(log, discovery.post_hits(responses.web_search_hits(log)))


def name_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised name keys of channel titles, profile names and post authors."""
    t = Tables(spark, data_dir)
    posts = discovery.post_hits(responses.web_search_hits(t.web_search_log))
    return analytics.name_match_keys(t.videos, t.web_search_log, posts)


def creator_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel ids and profile links grouped into creators by the names they share."""
    t = Tables(spark, data_dir)
    edges = linking.identity_edges(t.videos, linking.first_profile_match(_profile_requests(t)))
    return linking.creator_identity_clusters(graph.connected_components(edges))


def creator_cluster_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search appearances per creator cluster, so a creator's channels count once."""
    t = Tables(spark, data_dir)
    hits = responses.video_search_hits(t.video_search_log)
    return linking.cluster_appearances(creator_identity_clusters(spark, data_dir), hits)


def channel_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel ids with several titles and name keys with several ids."""
    return analytics.channel_name_conflicts(Tables(spark, data_dir).videos)


def author_channel_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post authors whose normalised name equals a channel's normalised title."""
    return analytics.author_channel_matches(discover_authors(spark, data_dir), Tables(spark, data_dir).videos)


def post_author_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post authors linked to crawled profile pages by URL slug."""
    t = Tables(spark, data_dir)
    posts = discovery.post_hits(responses.web_search_hits(t.web_search_log))
    return analytics.post_author_profile_pages(posts, latest.upsert_web_pages(t.web_pages))


# ---------------------------------------------------------------- sketches


def approx_distinct_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct videos per channel among the hits."""
    return approx.approx_distinct_videos_per_channel(
        responses.video_search_hits(Tables(spark, data_dir).video_search_log)
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current views per channel."""
    return approx.approx_view_quantiles(latest.upsert_video_stats(Tables(spark, data_dir).video_stats))


def approx_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels holding at least 0.5% of all hits."""
    return approx.approx_top_channels(responses.video_search_hits(Tables(spark, data_dir).video_search_log))


def approx_distinct_authors_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct post authors per post query."""
    posts = discovery.post_hits(responses.web_search_hits(Tables(spark, data_dir).web_search_log))
    return approx.approx_distinct_authors_per_query(posts)


# ---------------------------------------------------------------- streams


def stream_video_catalog_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The catalogue read as a stream and merged into a table keyed by video id."""
    root = root or session.work_folder(spark, "stream_video_catalog_upsert")
    source = table_path(data_dir, "videos")
    schema = latest.upsert_video_catalog(spark.read.parquet(source)).schema
    table = KeyedTable(spark, f"{root}/table", ["video_id"], schema, latest.VIDEO_CATALOG_ORDER)
    streams.upsert_stream(streams.file_stream(spark, source), table, f"{root}/checkpoint")
    return table.read()


def stream_video_stats_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Statistics snapshots read as a stream and merged into a table keyed by video id."""
    root = root or session.work_folder(spark, "stream_video_stats_upsert")
    source = table_path(data_dir, "video_stats")
    schema = latest.upsert_video_stats(spark.read.parquet(source)).schema
    table = KeyedTable(spark, f"{root}/table", ["video_id"], schema, latest.VIDEO_STATS_ORDER)
    streams.upsert_stream(streams.file_stream(spark, source), table, f"{root}/checkpoint")
    return table.read()


def stream_web_pages_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Crawled pages read as a stream and merged into a table keyed by URL."""
    root = root or session.work_folder(spark, "stream_web_pages_upsert")
    source = table_path(data_dir, "web_pages")
    schema = latest.upsert_web_pages(spark.read.parquet(source)).schema
    table = KeyedTable(spark, f"{root}/table", ["url"], schema, latest.WEB_PAGE_ORDER)
    streams.upsert_stream(streams.file_stream(spark, source), table, f"{root}/checkpoint")
    return table.read()


def stream_latest_channel_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Statistics responses read as a stream; each channel's latest usable one kept."""
    root = root or session.work_folder(spark, "stream_latest_channel_stats")
    source = table_path(data_dir, "channel_stat_log")
    schema = streams.channel_stats_of(spark.read.parquet(source)).schema
    table = KeyedTable(spark, f"{root}/table", ["channel_id"], schema, latest.CHANNEL_STATS_ORDER)
    streams.upsert_stream(
        streams.file_stream(spark, source), table, f"{root}/checkpoint", transform=streams.channel_stats_of
    )
    return table.read()


def stream_video_search_hits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Topic-search responses ingested as a stream into the hits table."""
    streams.use_rocksdb_state(spark)
    root = root or session.work_folder(spark, "stream_video_search_hits")
    source = table_path(data_dir, "video_search_log")
    sink = streams.ingest_search_stream(
        streams.file_stream(spark, source),
        f"{root}/sink",
        f"{root}/checkpoint",
        parse=streams.hits_of,
        bad=lambda b: responses.quarantine(b, responses.VIDEO_SEARCH_BODY, "items", "video_search_log"),
    )
    return sink.read("rows", streams.hits_of(spark.read.parquet(source)).schema)


def stream_web_search_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Web-search responses ingested as a stream into the results table."""
    streams.use_rocksdb_state(spark)
    root = root or session.work_folder(spark, "stream_web_search_ingest")
    source = table_path(data_dir, "web_search_log")
    sink = streams.ingest_search_stream(
        streams.file_stream(spark, source),
        f"{root}/sink",
        f"{root}/checkpoint",
        parse=streams.web_results_of,
        bad=lambda b: responses.quarantine(b, responses.WEB_SEARCH_BODY, "organic_results", "web_search_log"),
    )
    return sink.read("rows", streams.web_results_of(spark.read.parquet(source)).schema)


def stream_daily_channel_hits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-day, per-channel hit counts kept current from the response stream."""
    streams.use_rocksdb_state(spark)
    root = root or session.work_folder(spark, "stream_daily_channel_hits")
    stream = streams.file_stream(spark, table_path(data_dir, "video_search_log"))
    table = streams.aggregate_stream(
        streams.daily_video_hits_stream(stream), streams.DAILY_HIT_KEYS, f"{root}/table", f"{root}/checkpoint"
    )
    return streams.daily_channel_hits(table.read())


def stream_channel_appearances(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running per-channel appearances and newest hit date from the response stream."""
    streams.use_rocksdb_state(spark)
    root = root or session.work_folder(spark, "stream_channel_appearances")
    stream = streams.file_stream(spark, table_path(data_dir, "video_search_log"))
    table = streams.aggregate_stream(
        streams.channel_appearances_stream(stream),
        ["channel_name", "channel_id"],
        f"{root}/table",
        f"{root}/checkpoint",
    )
    return table.read().drop(streams.BATCH_COLUMN)


def stream_author_frequency(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running post-author appearance counts from the web-search stream."""
    streams.use_rocksdb_state(spark)
    root = root or session.work_folder(spark, "stream_author_frequency")
    stream = streams.file_stream(spark, table_path(data_dir, "web_search_log"))
    table = streams.aggregate_stream(
        streams.author_frequency_stream(stream), ["author"], f"{root}/table", f"{root}/checkpoint"
    )
    return table.read().drop(streams.BATCH_COLUMN)


# ---------------------------------------------------------------- files


def export_candidates_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the channel candidates as one ordered CSV file and read it back."""
    candidates = discover_channels(spark, data_dir)
    folder = session.work_folder(spark, "export_candidates_csv")
    csv_io.write_csv(candidates, folder, order_by=ranking.score_order(), single_file=True)
    return csv_io.read_csv(spark, folder, candidates.schema)


# ---------------------------------------------------------------- incremental


def incremental_search_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append new topic-search requests to a hits table (one run over the current log)."""
    root = root or session.work_folder(spark, "incremental_search_ingest")
    log = Tables(spark, data_dir).video_search_log
    runs = incremental.incremental_search_ingest(spark, log, root)
    return incremental.read_ingested_hits(runs, responses.video_search_hits(log).schema)


def incremental_discovery_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the channel candidates table from the summaries of all input seen so far."""
    root = root or session.work_folder(spark, "incremental_discovery_refresh")
    paths = {n: table_path(data_dir, n) for n in ("video_search_log", "channel_stat_log", "videos", "video_stats")}
    return incremental.refresh_discovery(spark, paths, root)


def rank_creators_full_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All four stages written as tables (resumable); returns the final ranking."""
    root = root or session.work_folder(spark, "rank_creators_full_run")
    return full_run.rank_creators(spark, Tables(spark, data_dir), root)["final_ranked_candidates"]


def rank_creators_from_catalogue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The full run on the catalogue and crawled pages alone, without collected searches."""
    root = root or session.work_folder(spark, "rank_creators_from_catalogue")
    return full_run.rank_creators_from_catalogue(spark, Tables(spark, data_dir), root)["final_ranked_candidates"]


def candidate_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist on 2026-01-01 against the current one: entered, left, up, down, same."""
    instant = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    inputs = _inputs(Tables(spark, data_dir))
    before = pipelines.discover_channels(pipelines.visible_before(inputs, instant), as_of=instant.date())
    after = pipelines.discover_channels(inputs)
    return ranking.rank_changes(before, after)


HISTORY_FIRST, HISTORY_LAST = dt.date(2024, 4, 1), dt.date(2026, 7, 1)


def discovery_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist and rank of each channel as of the first day of every month, 2024-04 to 2026-07."""
    inputs = _inputs(Tables(spark, data_dir))
    return backfill.rank_history(inputs, HISTORY_FIRST, HISTORY_LAST)


AUTHOR_HISTORY_FIRST = dt.date(2023, 2, 1)


def author_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post author's rank as of the first day of each month, 2023-02 to 2026-07."""
    results = responses.web_search_hits(Tables(spark, data_dir).web_search_log)
    return backfill.author_rank_history(results, AUTHOR_HISTORY_FIRST, HISTORY_LAST)


def shortlist_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, shortlisted channels that stayed, entered or left since the month before."""
    return backfill.shortlist_churn(discovery_rank_history(spark, data_dir), HISTORY_FIRST, HISTORY_LAST)


# ---------------------------------------------------------------- evidence


def fuzzy_creator_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post authors and channel names that are spelt alike."""
    return matching.fuzzy_creator_match(discover_authors(spark, data_dir), Tables(spark, data_dir).videos)


def profile_owner_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each profile link found belongs to the name searched for."""
    t = Tables(spark, data_dir)
    results = responses.web_search_results(_profile_requests(t))
    return matching.profile_owner_check(results, latest.upsert_web_pages(t.web_pages))


def weighted_page_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 crawled pages most relevant to each topic query, rare words counting more."""
    t = Tables(spark, data_dir)
    return search.weighted_page_search(t.web_pages, t.topic_queries)


def hit_time_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic-search hit with the statistics known when it was found."""
    t = Tables(spark, data_dir)
    stats = responses.channel_stat_responses(t.channel_stat_log, dedupe=False)
    return asof.hit_time_statistics(responses.video_search_hits(t.video_search_log), stats, t.video_stats)


def shortlist_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How firm each channel's place in the shortlist is."""
    return standing.shortlist_uncertainty(responses.video_search_hits(Tables(spark, data_dir).video_search_log))


def covering_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 30 channels that together cover the most subtopics."""
    hits = session.materialise(responses.video_search_hits(Tables(spark, data_dir).video_search_log), "hits")
    return standing.covering_shortlist(hits)


def channel_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels weighed by a random walk between queries and channels."""
    return standing.channel_authority(responses.video_search_hits(Tables(spark, data_dir).video_search_log))


def view_growth_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a tracked video's daily views rose or fell for good."""
    return growth.view_growth_breaks(Tables(spark, data_dir).video_view_readings)
