"""Column expressions: each takes and returns a ``pyspark.sql.Column``."""

from creatorscope.functions.scoring import (
    cadence_score,
    channel_url,
    combined_score,
    cross_source_bonus,
    engagement_score,
    final_score,
    recency_score,
    view_sub_ratio,
)
from creatorscope.functions.text import (
    extract_author,
    name_norm,
    phrase_in_tokens,
    post_slug,
    profile_query,
    profile_slug,
    term_count,
    tokenize,
    utc_date,
    utc_month,
)

__all__ = [
    "cadence_score",
    "channel_url",
    "combined_score",
    "cross_source_bonus",
    "engagement_score",
    "extract_author",
    "final_score",
    "name_norm",
    "phrase_in_tokens",
    "post_slug",
    "profile_query",
    "profile_slug",
    "recency_score",
    "term_count",
    "tokenize",
    "utc_date",
    "utc_month",
    "view_sub_ratio",
]
