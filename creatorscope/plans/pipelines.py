"""The four discovery stages, each a function of DataFrames.

1. :func:`discover_channels`: topic-search hits → channel roll-up →
   shortlist → activity and audience features → scores → ranked candidates.
2. :func:`bridge_profiles`: best candidate names → first profile link among
   each name's latest profile-search results.
3. :func:`discover_authors`: post-search results → author per URL slug →
   author counts.
4. :func:`merge_and_rank`: candidates joined to profiles and authors by
   normalised name → cross-source bonus → best rows.

A limit of ``None`` turns a cut off. Where a cut bounds a stage's keys, the
larger inputs are semi-joined to those keys first, so only the needed
channels, videos and requests are parsed and aggregated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorscope import config
from creatorscope.functions.text import name_norm
from creatorscope.operators import activity, discovery, linking, ranking
from creatorscope.session import materialise
from creatorscope.sources import responses


@dataclass(frozen=True)
class DiscoveryInputs:
    """Raw inputs of channel discovery."""

    video_search_log: DataFrame | None  # not needed where the hits are given
    channel_stat_log: DataFrame
    videos: DataFrame
    video_stats: DataFrame


def visible_before(inputs: DiscoveryInputs, instant: dt.datetime) -> DiscoveryInputs:
    """Only the rows collected strictly before ``instant`` (an aware datetime).

    Each filter is on a stored timestamp column, so it reaches the scan.
    """
    t = F.lit(instant)
    return DiscoveryInputs(
        video_search_log=inputs.video_search_log.where(F.col("requested_at") < t),
        channel_stat_log=inputs.channel_stat_log.where(F.col("requested_at") < t),
        videos=inputs.videos.where(F.col("ingested_at") < t),
        video_stats=inputs.video_stats.where(F.col("captured_at") < t),
    )


def enriched_candidates(
    inputs: DiscoveryInputs,
    as_of: dt.date = config.AS_OF,
    k: int | None = config.SHORTLIST_SIZE,
    hits: DataFrame | None = None,
) -> DataFrame:
    """Shortlisted (or, with ``k=None``, all) channel roll-up rows with features.

    ``hits`` may be given when the search log was already parsed. Otherwise it
    is parsed once and the hits are stored, as counts and samples both read them.
    """
    if hits is None:
        hits = materialise(responses.video_search_hits(inputs.video_search_log), "hits")
    shortlist = ranking.shortlist_channels(discovery.channel_appearances(hits), k)
    if k is None:
        # Scoring takes its bounds from the roll-up before it scores each row.
        shortlist = materialise(shortlist, "channel_appearances")
        stats = responses.latest_channel_stats(
            responses.channel_stat_responses(inputs.channel_stat_log, dedupe=False)
        )
        act = activity.catalogue_activity(inputs.videos, inputs.video_stats, as_of)
        return activity.enrich_channels(shortlist, stats, act)
    # A bounded shortlist (at most k rows) is computed once; its ids filter
    # the statistics and catalogue scans, so only those channels' rows are
    # parsed and aggregated.
    shortlist = materialise(shortlist, "shortlist")
    ids = [r.channel_id for r in shortlist.select("channel_id").distinct().collect() if r.channel_id is not None]
    stat_log = inputs.channel_stat_log.where(F.col("channel_id").isin(ids))
    stats = responses.latest_channel_stats(responses.channel_stat_responses(stat_log, dedupe=False))
    act = activity.shortlist_activity(inputs.videos, inputs.video_stats, ids, as_of)
    return activity.enrich_channels(shortlist, stats, act)


def discover_channels(
    inputs: DiscoveryInputs,
    as_of: dt.date = config.AS_OF,
    k: int | None = config.SHORTLIST_SIZE,
    weights: tuple[float, float, float, float] = config.SCORE_WEIGHTS,
    hits: DataFrame | None = None,
) -> DataFrame:
    """Stage 1: the ranked channel candidates table.

    The shortlist cut comes before enrichment and scoring, so frequency is
    normalised over the shortlist. Rows are ordered by final score
    descending, then channel name and id.
    """
    ranked = ranking.rank_channels(ranking.score_channels(enriched_candidates(inputs, as_of, k, hits), weights))
    # At most k rows: stored once, so the stages that read the candidates
    # (bridge, merge) do not each recompute discovery.
    return ranked if k is None else ranking.rank_channels(materialise(ranked, "channel_candidates"))


def bridge_profiles(
    candidates: DataFrame,
    web_requests: DataFrame,
    k: int | None = config.BRIDGE_SIZE,
    keep_rank: bool = False,
) -> DataFrame:
    """Stage 2: one profile lookup result per bridged candidate row.

    The ``k`` best-scoring names, neither trimmed nor deduplicated, each get
    the first profile link among the top results of their latest profile
    search, or a NULL link and empty snippet. ``keep_rank`` adds the
    candidate's 1-based rank, so the order survives a write.
    """
    names = ranking.bridge_candidates(candidates, k)
    if k is not None:
        # At most k names: an IN filter that reaches the log's scan, not a join.
        wanted = [r.name for r in names.select("name").distinct().collect() if r.name is not None]
        web_requests = web_requests.where(F.col("name").isin(wanted))
    matches = linking.first_profile_match(web_requests)
    found = linking.attach_profiles(names, matches)
    cols = ["rank", "name", "linkedin_url", "snippet"] if keep_rank else ["name", "linkedin_url", "snippet"]
    return found.orderBy("rank").select(*cols)


def discover_authors(web_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage 3: the raw posts table and the ranked authors table.

    The posts are stored, as the authors' counts and samples both read them.
    """
    posts = materialise(discovery.post_hits(web_results), "posts")
    authors = discovery.rank_authors(discovery.author_frequency(posts))
    return posts, authors


def merge_candidates(candidates: DataFrame, profiles: DataFrame, authors: DataFrame, bounded: bool) -> DataFrame:
    """Candidates left-joined to profile links and post counts, scored.

    When the candidates are a bounded shortlist, authors are first
    semi-joined to the candidates' keys so the author side stays small.
    """
    merged = linking.join_profiles(candidates, profiles)
    if bounded:
        keys = merged.select("name_norm").where(F.col("name_norm").isNotNull()).distinct()
        authors = authors.join(keys, name_norm(F.col("author")) == keys["name_norm"], "left_semi")
    return linking.cross_source_scores(linking.join_post_counts(merged, authors))


def merge_and_rank(
    candidates: DataFrame, profiles: DataFrame, authors: DataFrame, k: int | None = config.FINAL_SIZE
) -> DataFrame:
    """Stage 4: the final ranked candidates, best ``k`` by combined score."""
    return ranking.final_top_k(merge_candidates(candidates, profiles, authors, bounded=True), k)
