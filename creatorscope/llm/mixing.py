"""Mix sources to target weights by repeating or thinning their documents.

The words of each source are summed, a target share is derived from the
source's weight, and the ratio of target to size is the source's repetition
rate. Each document is emitted ``floor(rate)`` times, plus one more copy with
a probability equal to the fraction, decided by a hash of its id and a seed,
so that reruns agree and a source may spread over any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorscope import session
from creatorscope.llm.quality_rules import WORD

#: Rates of up to so many sources (under 1 MB) are sent to every task; beyond, they are joined by a shuffle.
SENT_SOURCES = 10_000


def n_words(text: str) -> Column:
    """Words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], amount: float, most: float) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. The
    sources in code point order (null last) weigh ``weights``, repeating, and
    share ``amount`` times all words. No target exceeds ``most`` times its
    source; what a source cannot take is shared by the others by weight.

    Ordered by how soon a growing common level (words per unit of weight)
    fills them, the sources that stay full come first; the rest share the
    remainder. Both windows run over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(ordered) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * most
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = amount * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = weighted.withColumn("full", limit / F.col("weight") <= rest / left)
    spare = amount * F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), limit).otherwise(0.0)).over(everything)
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), limit).otherwise(spare * F.col("weight") / F.when(sharing > 0, sharing))
    return levelled.select("source", "source_size", target.alias("target"))


def copies(rate: Column, key: Column, seed: int) -> Column:
    """``floor(rate)``, plus one with the probability of the fraction."""
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    amount: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns the rows and columns of ``docs`` with ``size`` (words),
    ``source_size``, ``target`` (its source's) and ``copies``, which replace
    columns of the same name. ``repeated`` turns them into the mix.

    A null source is a source of its own. Documents without words are of size
    0; a source without any has target 0 and gives no copies. Rows with equal
    ids draw alike, null ids included. An empty table gives an empty result.
    """
    added = ["size", "source_size", "target", "copies"]
    sized = docs.drop(*added).withColumn("size", n_words(text))
    totals = docs.select(F.col(source).alias("source"), n_words(text).alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = session.materialise(source_targets(totals, weights, amount, most), "targets").withColumnRenamed("source", "_source")
    if targets.limit(SENT_SOURCES + 1).count() <= SENT_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = sized.join(targets, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    return joined.withColumn("copies", copies(rate, F.col(doc_id), seed))


def repeated(mixed: DataFrame) -> DataFrame:
    """One row for each copy of a document that the mix takes."""
    taken = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return taken.drop("_copy", "size", "source_size", "target", "copies")
