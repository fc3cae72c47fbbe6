"""Approximate aggregates with bounded memory per group.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
sketch (``percentile_approx``) keep a fixed-size buffer per group and merge
partial buffers across partitions, so a hot channel costs no more memory
than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: two standard
# deviations stay within 5%.
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000


def approx_distinct_videos_per_channel(hits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct videos per channel among the hits (at least 1 when any exist)."""
    est = F.approx_count_distinct("video_id", rsd)
    return (
        hits.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(est.alias("_est"), F.count("video_id").alias("_n"))
        .select(
            "channel_id",
            F.when((F.col("_n") > 0) & (F.col("_est") < 1), F.lit(1).cast("long"))
            .otherwise(F.col("_est"))
            .alias("distinct_videos"),
        )
    )


def approx_view_quantiles(current_stats: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per channel: exact count of non-null views and approximate median and 90th percentile."""
    q = F.percentile_approx("view_count", [0.5, 0.9], accuracy)
    return (
        current_stats.where(F.col("view_count").isNotNull())
        .groupBy("channel_id")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("channel_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_top_channels(hits: DataFrame, share: float = 0.005) -> DataFrame:
    """Channels holding at least ``share`` of all hits, with their hit counts.

    Counts are exact: a per-channel count combines on the map side to one
    number per channel and partition, which is as small as a frequency
    sketch and has no error. The total is a scalar subquery.
    """
    keyed = hits.where(F.col("channel_id").isNotNull())
    total = keyed.select(F.count("*")).scalar()
    counts = keyed.groupBy("channel_id").agg(F.count("*").alias("est_hits"))
    return counts.where(F.col("est_hits").cast("double") >= total.cast("double") * F.lit(share))


def approx_distinct_authors_per_query(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct author strings per post query."""
    return posts.groupBy("query_idx").agg(F.approx_count_distinct("author", rsd).alias("authors"))
