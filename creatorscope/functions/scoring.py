"""Scoring expressions of the channel model and of the cross-source merge.

ANSI mode raises on division by zero, so every ratio is guarded; ``greatest``
and ``least`` skip NULLs, so their inputs are filled before they are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorscope import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def view_sub_ratio(views: Column | str, subscribers: Column | str) -> Column:
    """Mean recent views per subscriber, reading 0 subscribers as 1 (no cap)."""
    subs = _col(subscribers)
    return _col(views).cast("double") / F.when(subs == 0, F.lit(1)).otherwise(subs).cast("double")


def recency_score(days: Column | str, horizon: float = config.RECENCY_HORIZON_DAYS) -> Column:
    """``max(0, 1 - days / horizon)``; negative days score above 1."""
    return F.greatest(F.lit(0.0), F.lit(1.0) - _col(days).cast("double") / F.lit(float(horizon)))


def cadence_score(gap_days: Column | str, horizon: float = config.CADENCE_HORIZON_DAYS) -> Column:
    """``max(0, 1 - gap / horizon)`` for the mean gap between uploads."""
    return F.greatest(F.lit(0.0), F.lit(1.0) - _col(gap_days).cast("double") / F.lit(float(horizon)))


def engagement_score(
    ratio: Column | str, low: float = config.ENGAGEMENT_LOW, high: float = config.ENGAGEMENT_HIGH
) -> Column:
    """``min(1, r / high)`` when ``r >= low``, otherwise ``r / low * 0.5``."""
    r = _col(ratio).cast("double")
    return F.when(r >= F.lit(low), F.least(F.lit(1.0), r / F.lit(high))).otherwise(r / F.lit(low) * F.lit(0.5))


def final_score(
    freq: Column | str,
    recency: Column | str,
    cadence: Column | str,
    engagement: Column | str,
    weights: tuple[float, float, float, float] = config.SCORE_WEIGHTS,
) -> Column:
    """Weighted sum of the four components, added in this order."""
    w_f, w_r, w_c, w_e = (F.lit(float(w)) for w in weights)
    return _col(freq) * w_f + _col(recency) * w_r + _col(cadence) * w_c + _col(engagement) * w_e


def channel_url(channel_id: Column | str, prefix: str = config.CHANNEL_URL_PREFIX) -> Column:
    """Public URL of a channel."""
    return F.concat(F.lit(prefix), _col(channel_id))


def cross_source_bonus(
    has_profile: Column | str, post_appearances: Column | str, weights: tuple[float, float] = config.BONUS_WEIGHTS
) -> Column:
    """Bonus for a profile link plus a bonus for any post, however many."""
    w_profile, w_posts = weights
    has_posts = (_col(post_appearances) > 0).cast("long")
    return _col(has_profile).cast("double") * F.lit(float(w_profile)) + has_posts.cast("double") * F.lit(float(w_posts))


def combined_score(score: Column | str, bonus: Column | str) -> Column:
    """Channel score plus bonus, with no rescaling (it may exceed 1)."""
    return _col(score) + _col(bonus)
