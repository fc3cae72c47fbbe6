"""Lasting changes in how fast a video gains views."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorscope.functions.text import utc_date

#: Fewest days of a run, and how much a further break must save (in noise variances times the logarithm of the days).
SHORTEST_RUN, BREAK_COST = 7, 3.0


def daily_gains(readings: DataFrame) -> DataFrame:
    """Views gained per day by ``video_id``, for each ``day`` with a reading but the first.

    A day counts with its latest reading. A gain over several days is spread
    evenly, and a counter that was corrected downwards gained nothing.
    """
    # Spark sums up session windows before the shuffle and deals them out by the other keys alone. With a
    # session for each day, one shuffle brings a video's days together, and a day's many readings don't travel.
    day_start = F.timestamp_seconds(F.unix_date(utc_date("read_at")) * F.lit(86_400))
    # No day starts at noon: readings without a time have a session of their own there.
    session = F.session_window(F.coalesce(day_start, F.timestamp_seconds(F.lit(43_200))), "1 hour")
    latest = (
        readings.where(F.col("view_count").isNotNull())
        .groupBy("video_id", session)
        .agg(F.max(F.struct("read_at", "view_count")).alias("last"))
        .select("video_id", utc_date("last.read_at").alias("day"), F.col("last.view_count").alias("views"))
    )
    # One row per video: its days, of which it has at most as many as the time span.
    days = latest.groupBy("video_id").agg(F.array_sort(F.collect_list(F.struct("day", "views"))).alias("days"))
    later = F.slice("days", 2, F.greatest(F.size("days") - 1, F.lit(0)))
    gain = lambda now, i: F.struct(
        now["day"].alias("day"),
        F.greatest((now["views"] - F.get("days", i)["views"]) / F.date_diff(now["day"], F.get("days", i)["day"]), F.lit(0.0)).alias("gain"),
    )
    return days.select("video_id", F.transform(later, gain).alias("gains"))


def run_starts(values: np.ndarray, shortest: int = SHORTEST_RUN, cost: float = BREAK_COST) -> list[int]:
    """Where the runs after the first begin when ``values`` are split best.

    Best is the least sum of squared differences from each run's mean plus the
    price of the breaks, ties going to fewer and then to earlier breaks. The price
    is ``cost`` times the noise, half the mean squared difference of neighbours,
    times the logarithm of the number of values.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    price = cost * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values**2)]
    # The best split of the first ``end`` values: its total, its number of breaks and where its last run starts.
    total, breaks, starts = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), [()] * (n + 1)
    for end in range(shortest, n + 1):
        begin = np.r_[0, shortest : end - shortest + 1] if end >= 2 * shortest else np.zeros(1, np.int64)
        spread = np.maximum(squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin), 0)
        options = spread + np.where(begin > 0, total[begin] + price, 0)
        near = begin[options <= options.min() + 1e-9 * (1 + abs(options.min()))]
        best = min(near.tolist(), key=lambda b: ((breaks[b] + 1, (*starts[b], b)) if b else (0, ())))
        total[end] = options[np.searchsorted(begin, best)]
        if best:
            breaks[end], starts[end] = breaks[best] + 1, (*starts[best], best)
    return list(starts[n])


def _breaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for video, gains in zip(batch.column("video_id").to_pylist(), batch.column("gains"), strict=True):
            days, values = gains.values.field("day"), gains.values.field("gain").to_numpy()
            cuts = [0, *run_starts(np.log1p(values)), len(values)]
            means = [float(values[a:b].mean()) if b > a else 0.0 for a, b in zip(cuts, cuts[1:], strict=False)]
            found += [(video, days[at].as_py(), before, after) for at, before, after in zip(cuts[1:-1], means, means[1:], strict=False)]
        columns = list(zip(*found, strict=True)) or [()] * 4
        types = [pa.string(), pa.date32(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["video_id", "break_date", "gain_before", "gain_after"])


def view_growth_breaks(readings: DataFrame) -> DataFrame:
    """The days from which a tracked video gains views at another rate, with the mean gains before and after.

    Rates are compared by their logarithm. Videos with too few days for two runs
    have no breaks; the order of the readings and exact repeats do not matter.
    """
    return daily_gains(readings).mapInArrow(_breaks, "video_id string, break_date date, gain_before double, gain_after double")
