"""A join that no frequent key can gather in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key held by more than one row in so many is frequent; there can be no more such keys than this.
FREQUENT = 1000


def join_by_frequency(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """Give each row the values of its key.

    ``values`` has one row for each ``key`` with ``count``, how many of ``rows``
    hold it. The values of frequent keys, at most ``FREQUENT``, are broadcast,
    so their rows stay where they are; all others meet by a shuffle. Null keys
    match nothing. Returns the columns of both but ``count``.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    frequent = values.where(F.col(count) * FREQUENT > total).drop(count)
    rest = values.where(F.col(count) * FREQUENT <= total).drop(count)
    spread = rows.join(F.broadcast(frequent), key)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(rest, key)
    return spread.unionByName(others)
