"""Monthly backfill of channel discovery in one plan.

Running point-in-time discovery once per month would parse and aggregate
every log once per month. Here each stored row is tagged with its
*bucket*: the index of the first month start strictly after the row was
collected, so a row is visible at month ``m`` exactly when its bucket is at
most ``m``. Every month is then computed from bucket-level partial results:

- appearances: hits are counted per (channel, bucket), map-side combined,
  so the busiest channel never gathers; each channel then holds at most
  one entry per month, and running sums give the count at every month from
  the channel's first visible one.
- shortlist: the best ``k`` channels per month, planned as a
  ``WindowGroupLimit`` that also runs before the shuffle.
- statistics, uploads and snapshots are read only for the shortlisted
  channels (at most ``k`` per month, a fixed bound, so the shortlist and
  the newest uploads are stored once and their key sets broadcast),
  reduced per bucket first, and only then matched with the months in which
  they are visible.

Uploads: a video's date at month ``m`` is its greatest visible
``published_at``. Any of a channel's newest ``n`` videos at ``m`` is among
the newest ``n`` of the bucket holding its greatest visible row, so keeping
the newest ``n`` per (channel, bucket) loses no answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorscope import config
from creatorscope.functions import scoring
from creatorscope.functions.text import utc_date, utc_month
from creatorscope.operators import discovery, ranking
from creatorscope.plans.pipelines import DiscoveryInputs
from creatorscope.session import materialise
from creatorscope.sources import responses

HISTORY_COLUMNS = ["as_of", "rank", "channel_name", "channel_id", "appearances", "final_score"]


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _bucket(ts: Column | str, first: dt.date) -> Column:
    """Index of the first month start (00:00 UTC) strictly after ``ts``; 0 before ``first``."""
    month = utc_month(ts)
    offset = (F.year(month) - F.lit(first.year)) * 12 + (F.month(month) - F.lit(first.month)) + 1
    return F.greatest(F.lit(0), offset)


def _as_of_date(m: Column, first: dt.date) -> Column:
    return F.add_months(F.lit(first), m.cast("int"))


def monthly_appearances(hits: DataFrame, first: dt.date, months: int) -> DataFrame:
    """Per channel row and month at which it is visible: its running appearances.

    Hits are counted per (channel, bucket) first, a map-side combined
    aggregation, so each channel then holds at most one entry per month
    however many hits it has; running sums over those entries give the
    count at every month from the channel's first visible one.

    Columns: ``m`` (month index), ``channel_name``, ``channel_id``,
    ``appearances``.
    """
    keyed = hits.where(F.col("channel_name").isNotNull() & F.col("channel_id").isNotNull()).withColumn(
        "_b", _bucket("requested_at", first)
    )
    per_bucket = keyed.groupBy("channel_name", "channel_id", "_b").agg(F.count("video_id").alias("_n"))
    per_channel = per_bucket.groupBy("channel_name", "channel_id").agg(
        F.collect_list(F.struct("_b", "_n")).alias("_c"), F.min("_b").alias("_first")
    )
    running = F.transform(
        F.sequence(F.col("_first"), F.lit(months - 1)),
        lambda m: F.struct(
            m.alias("m"),
            F.aggregate(
                F.filter("_c", lambda e: e["_b"] <= m), F.lit(0).cast("long"), lambda acc, e: acc + e["_n"]
            ).alias("appearances"),
        ),
    )
    return (
        per_channel.where(F.col("_first") <= F.lit(months - 1))
        .select("channel_name", "channel_id", F.inline(running))
        .select(F.col("m").cast("int").alias("m"), "channel_name", "channel_id", "appearances")
    )


def monthly_shortlist(appearances: DataFrame, k: int) -> DataFrame:
    """Best ``k`` channel rows per month by appearances, then name and id."""
    w = Window.partitionBy("m").orderBy(
        F.col("appearances").desc(), F.col("channel_name").asc(), F.col("channel_id").asc()
    )
    return appearances.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def _visible_months(per_bucket: DataFrame, pairs: DataFrame, key: str) -> DataFrame:
    """Each bucket-level row once per shortlisted month that can see it (bucket <= m)."""
    return per_bucket.join(pairs, key).where(F.col("_b") <= F.col("m"))


def monthly_channel_stats(stat_log: DataFrame, pairs: DataFrame, first: dt.date) -> DataFrame:
    """Latest parsed statistics per (month, channel) among the responses visible then."""
    ids = pairs.select("channel_id").distinct()
    log = stat_log.join(ids, "channel_id", "left_semi")
    parsed = responses.channel_stat_responses(log, dedupe=False).withColumn("_b", _bucket("requested_at", first))
    latest = F.max(F.struct("requested_at", "request_id", "subscriber_count", "video_count"))
    per_bucket = parsed.groupBy("channel_id", "_b").agg(latest.alias("_s"))
    return (
        _visible_months(per_bucket, pairs, "channel_id")
        .groupBy("m", "channel_id")
        .agg(F.max("_s").alias("_s"))
        .select(
            "m",
            "channel_id",
            F.col("_s.subscriber_count").alias("subscriber_count"),
            F.col("_s.video_count").alias("video_count"),
        )
    )


def monthly_recent_uploads(videos: DataFrame, pairs: DataFrame, first: dt.date, n: int) -> DataFrame:
    """Newest ``n`` uploads per (month, channel), seeing only rows ingested before the month."""
    ids = pairs.select("channel_id").distinct()
    cat = videos.join(ids, "channel_id", "left_semi").withColumn("_b", _bucket("ingested_at", first))
    per_bucket = cat.groupBy("channel_id", "video_id", "_b").agg(utc_date(F.max("published_at")).alias("upload_date"))
    newest = Window.partitionBy("channel_id", "_b").orderBy(F.col("upload_date").desc(), F.col("video_id").asc())
    kept = per_bucket.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= n).drop("_rn")
    dated = (
        _visible_months(kept, pairs, "channel_id")
        .groupBy("m", "channel_id", "video_id")
        .agg(F.max("upload_date").alias("upload_date"))
    )
    recent = Window.partitionBy("m", "channel_id").orderBy(F.col("upload_date").desc(), F.col("video_id").asc())
    return dated.withColumn("rn", F.row_number().over(recent)).where(F.col("rn") <= n)


def monthly_video_views(video_stats: DataFrame, recent: DataFrame, first: dt.date) -> DataFrame:
    """View count of the latest visible snapshot per (month, recent video); NULL reads as 0.

    Latest means greatest ``captured_at``, then view, like and comment count
    with NULL lowest, the order of the current-statistics table.
    """
    wanted = recent.select("m", "video_id")
    ids = wanted.select("video_id").distinct()
    stats = video_stats.join(ids, "video_id", "left_semi").withColumn("_b", _bucket("captured_at", first))
    snap = F.max(F.struct("captured_at", "view_count", "like_count", "comment_count"))
    per_bucket = stats.groupBy("video_id", "_b").agg(snap.alias("_s"))
    return (
        _visible_months(per_bucket, wanted, "video_id")
        .groupBy("m", "video_id")
        .agg(F.max("_s").alias("_s"))
        .select("m", "video_id", F.coalesce(F.col("_s.view_count"), F.lit(0).cast("long")).alias("view_count"))
    )


def monthly_activity(recent: DataFrame, views: DataFrame, first: dt.date) -> DataFrame:
    """Mean recent views, days since the last upload and cadence per (month, channel)."""
    v = recent.join(views, ["m", "video_id"], "inner").groupBy("m", "channel_id").agg(
        F.avg("view_count").alias("avg_views")
    )
    d = recent.groupBy("m", "channel_id").agg(
        F.count("*").alias("n_recent"), F.max("upload_date").alias("newest"), F.min("upload_date").alias("oldest")
    )
    n = F.col("n_recent")
    cadence = F.when(n < 2, F.lit(config.NO_CADENCE_DAYS)).otherwise(
        F.datediff("newest", "oldest").cast("double") / (n - 1).cast("double")
    )
    return d.join(v, ["m", "channel_id"], "left").select(
        "m",
        "channel_id",
        F.coalesce("avg_views", F.lit(0.0)).alias("avg_recent_views"),
        F.datediff(_as_of_date(F.col("m"), first), F.col("newest")).cast("long").alias("days_since_last_upload"),
        cadence.alias("posting_cadence_days"),
    )


def rank_history(
    inputs: DiscoveryInputs,
    first: dt.date,
    last: dt.date,
    k: int = config.SHORTLIST_SIZE,
    n: int = config.RECENT_UPLOADS,
    weights: tuple[float, float, float, float] = config.SCORE_WEIGHTS,
) -> DataFrame:
    """Shortlist, score and rank of each channel as of the first day of every month.

    For every month start ``as_of`` from ``first`` to ``last`` (00:00 UTC),
    the rows equal channel discovery run on the rows collected before
    ``as_of``, with ``as_of`` as the reference date. ``rank`` is the 1-based
    position by final score, then name and id.
    """
    starts = month_starts(first, last)
    months = len(starts)
    end = dt.datetime.combine(starts[-1], dt.time(), tzinfo=dt.timezone.utc)

    def before_end(df: DataFrame, col: str) -> DataFrame:
        return df.where(F.col(col) < F.lit(end))

    hits = responses.video_search_hits(before_end(inputs.video_search_log, "requested_at"))
    # At most k rows per month, and n uploads per shortlisted channel and
    # month: both are stored once, so the statistics, catalogue and snapshot
    # branches read them instead of each recomputing the monthly roll-up.
    shortlist = materialise(monthly_shortlist(monthly_appearances(hits, first, months), k), "shortlist")
    pairs = shortlist.select("m", "channel_id").distinct()
    stats = monthly_channel_stats(before_end(inputs.channel_stat_log, "requested_at"), pairs, first)
    recent = materialise(
        monthly_recent_uploads(before_end(inputs.videos, "ingested_at"), pairs, first, n),
        "recent_uploads",
    )
    views = monthly_video_views(before_end(inputs.video_stats, "captured_at"), recent, first)
    act = monthly_activity(recent, views, first)
    enriched = shortlist.join(stats, ["m", "channel_id"], "left").join(act, ["m", "channel_id"], "left").select(
        "m",
        "channel_name",
        "channel_id",
        "appearances",
        F.coalesce("subscriber_count", F.lit(0).cast("long")).alias("subscriber_count"),
        F.coalesce("avg_recent_views", F.lit(0.0)).alias("avg_recent_views"),
        F.coalesce("days_since_last_upload", F.lit(config.NO_UPLOAD_DAYS).cast("long")).alias(
            "days_since_last_upload"
        ),
        F.coalesce("posting_cadence_days", F.lit(config.NO_CADENCE_DAYS)).alias("posting_cadence_days"),
    )
    month = Window.partitionBy("m")
    lo, hi = F.min("appearances").over(month), F.max("appearances").over(month)
    span = (hi - lo).cast("double")
    freq = F.when(span == 0, F.lit(0.0)).otherwise((F.col("appearances") - lo).cast("double") / span)
    ratio = scoring.view_sub_ratio("avg_recent_views", "subscriber_count")
    scored = enriched.withColumn(
        "final_score",
        scoring.final_score(
            freq,
            scoring.recency_score("days_since_last_upload"),
            scoring.cadence_score("posting_cadence_days"),
            scoring.engagement_score(ratio),
            weights,
        ),
    )
    order = month.orderBy(F.col("final_score").desc(), F.col("channel_name").asc(), F.col("channel_id").asc())
    return scored.select(
        _as_of_date(F.col("m"), first).alias("as_of"),
        F.row_number().over(order).cast("long").alias("rank"),
        "channel_name",
        "channel_id",
        F.col("appearances").cast("long").alias("appearances"),
        "final_score",
    )


def shortlist_churn(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Month-over-month change of the shortlist in a rank history.

    For every month start after ``first`` up to ``last``: how many channels
    are shortlisted, how many of them were shortlisted the month before
    (``stayed``), how many are new (``entered``) and how many of the month
    before are gone (``left``). Each month's rows meet the previous month's
    rows shifted one month on, in one aggregation by (month, channel), so
    no join is needed.
    """
    key = ["channel_name", "channel_id"]
    now = history.where(F.col("as_of") > F.lit(first)).select(
        "as_of", *key, F.lit(1).alias("_now"), F.lit(0).alias("_prev")
    )
    prev = history.where(F.col("as_of") < F.lit(last)).select(
        F.add_months("as_of", 1).alias("as_of"), *key, F.lit(0).alias("_now"), F.lit(1).alias("_prev")
    )
    flags = now.unionByName(prev).groupBy("as_of", *key).agg(F.max("_now").alias("n"), F.max("_prev").alias("p"))
    n, p = F.col("n") == 1, F.col("p") == 1
    return flags.groupBy("as_of").agg(
        F.count(F.when(n, True)).alias("shortlisted"),
        F.count(F.when(n & p, True)).alias("stayed"),
        F.count(F.when(n & ~p, True)).alias("entered"),
        F.count(F.when(~n & p, True)).alias("left"),
    )


def author_rank_history(web_results: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every post author's rank and appearances as of the first day of each month.

    A month sees the results collected before it began. New results are
    counted per author and month first, so an author has at most one row per
    month in the running sum, and a month's ranks come from one global
    ranking of all months.
    """
    posts = discovery.post_hits(web_results, "requested_at")
    seen_from = F.greatest(F.add_months(utc_month("requested_at"), 1), F.lit(first))
    new = posts.groupBy("author", seen_from.alias("from")).agg(F.count("url").alias("new")).where(F.col("from") <= F.lit(last))
    by_author = Window.partitionBy("author").orderBy("from")
    until = F.coalesce(F.add_months(F.lead("from").over(by_author), -1), F.lit(last))
    held = new.withColumn("appearances", F.sum("new").over(by_author)).withColumn("until", until)
    monthly = held.select(
        F.explode(F.sequence("from", "until", F.expr("interval 1 month"))).alias("as_of"), "author", "appearances"
    )
    ranked = ranking.global_rank(monthly, [F.col("as_of"), F.col("appearances").desc(), F.col("author")], "_place")
    starts = ranked.groupBy("as_of").agg(F.min("_place").alias("_start"))
    return ranked.join(starts, "as_of").select(
        "as_of", (F.col("_place") - F.col("_start") + 1).alias("rank"), "author", "appearances"
    )
