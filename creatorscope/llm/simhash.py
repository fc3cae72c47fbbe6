"""Near-duplicate documents by SimHash fingerprints, found with multi-index hashing.

A fingerprint has 64 bits, each set if more than half of the text's word
shingles have it set in their hash, so similar texts differ in few bits. To find
all fingerprints within three bits of each other without comparing all pairs:

1. **Segments.** Every distinct fingerprint enters an index once for each of its
   two 32-bit halves. If two fingerprints differ in three bits or fewer, they
   differ in at most one bit of one half.
2. **Balls.** So each fingerprint looks up, for each half, the half itself and
   every value that one bit less gives (of two values one bit apart, one is the
   other with a bit cleared). Matches are then verified over all 64 bits.
3. **Crowded entries.** Many near copies may share a half. Entries with more than
   ``CROWD`` fingerprints are indexed again within themselves, by the two
   quarters of the other half, in which the same holds. 48 bits are then fixed,
   so no entry outgrows a task however large the corpus.

All steps are exact; equal fingerprints are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorscope import session
from creatorscope.llm import hashing, packing
from creatorscope.llm.joins import join_by_frequency
from creatorscope.operators.graph import connected_components

#: Two fingerprints are linked if they differ in at most this many bits.
MOST_BITS = 3
#: Fingerprints under one index entry that are compared without indexing them again.
CROWD = 256
#: Shingles hashed at a time within a task.
BLOCK = 1 << 16


def fingerprints(texts: pa.Array, size: int = 3) -> np.ndarray:
    """The SimHash of each text over its runs of ``size`` words, repeats included.

    Words are joined by one space and A-Z count as a-z; the hash is XXH64 with
    seed 42. A text with fewer words is one shingle; one without words has the
    fingerprint zero.
    """
    words = hashing.words_of(texts, lower=True)
    lengths, n = words.ends - words.starts, words.counts
    # The same words in lower case with one space after each.
    starts = np.r_[0, np.cumsum(lengths + 1)]
    joined = np.full(starts[-1], ord(" "), np.uint8)
    joined[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = hashing.folded(words)
    joined = joined.tobytes()

    owner = words.texts()
    first = np.flatnonzero(np.arange(len(owner)) <= np.maximum(words.bounds[:-1], words.bounds[1:] - size)[owner])
    last = np.minimum(first + size, words.bounds[1:][owner[first]])
    ones = np.zeros((len(n), 64), np.int64)
    for at in range(0, len(first), BLOCK):
        a, b, t = first[at : at + BLOCK], last[at : at + BLOCK], owner[first[at : at + BLOCK]]
        ranges = zip(starts[a].tolist(), (starts[b] - 1).tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in ranges], np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        heads = np.flatnonzero(packing.run_heads(t))
        ones[t[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    shingles = np.where(n > 0, np.maximum(1, n - size + 1), 0)
    return np.packbits(2 * ones > shingles[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprint(text: str | Column, size: int = 3) -> Column:
    """The fingerprint of each text as a 64-bit integer; that of a null text is zero."""

    @F.arrow_udf("long")
    def marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [fingerprints(x.column("text"), size) for x in packing.slices(iter([pa.record_batch([texts], ["text"])]))]
            yield pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return marked(text)


def _segments(value: Column, bits: int) -> Column:
    """The lower and the upper half of a value of ``2 * bits`` bits, each marked with its place above its bits."""
    return F.array(value.bitwiseAND((1 << bits) - 1), F.shiftrightunsigned(value, bits).bitwiseOR(F.lit(1 << bits)))


def _masks(bits: int) -> Column:
    return F.array(*[F.lit(1 << i).cast("long") for i in range(bits)])


def _quarters(fingerprint: str) -> Column:
    """The two quarters of the half that ``entry`` does not fix."""
    value = F.col(fingerprint)
    other = F.when(F.col("entry") < 1 << 32, F.shiftrightunsigned(value, 32)).otherwise(value.bitwiseAND((1 << 32) - 1))
    return F.explode(_segments(other, 16)).alias("quarter")


def near_pairs(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """All pairs of the distinct ``fingerprint`` values within ``MOST_BITS`` bits, as ``src`` and ``dst``.

    A pair may come more than once. Spark takes a table whose lists are exploded
    to be as small as before, so it is told not to broadcast the joined sides.
    """
    index = prints.select("fingerprint", F.explode(_segments(F.col("fingerprint"), 32)).alias("entry"))
    sizes = index.groupBy("entry").agg(F.count("*").alias("size")).hint("merge")
    own = prints.select(F.col("fingerprint").alias("asking"), F.explode(_segments(F.col("fingerprint"), 32)).alias("own"))
    fewer = F.transform(F.filter(_masks(32), lambda m: F.col("own").bitwiseAND(m) != 0), lambda m: F.col("own") - m)
    asked = own.select("asking", "own", F.explode(F.concat(F.array("own"), fewer)).alias("entry")).select("asking", "entry", (F.col("own") == F.col("entry")).alias("same"))
    # Few of the values asked for are in the index, and most of these are the asking fingerprint's own.
    met = session.materialise(asked.join(sizes, "entry").where("size > 1 or not same").drop("same"), "index-matches")

    near = (F.bit_count(F.col("asking").bitwiseXOR(F.col("fingerprint"))) <= MOST_BITS) & (F.col("asking") != F.col("fingerprint"))
    few = met.where(F.col("size") <= crowd).join(index.hint("merge"), "entry")
    crowded = index.join(sizes.where(F.col("size") > crowd), "entry").select("fingerprint", "entry", _quarters("fingerprint"))
    asking = met.where(F.col("size") > crowd).select("asking", "entry", _quarters("asking"))
    around = F.concat(F.array("quarter"), F.transform(_masks(16), lambda m: F.col("quarter").bitwiseXOR(m)))
    many = asking.select("asking", "entry", F.explode(around).alias("quarter")).join(crowded.hint("merge"), ["entry", "quarter"])
    pair = [F.col("asking").alias("src"), F.col("fingerprint").alias("dst")]
    return few.where(near).select(*pair).unionByName(many.where(near).select(*pair))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents connected by links between near fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id reachable by links, for every row of
    ``docs``. Texts that are null, empty or without words have the fingerprint
    zero and are linked like any other. Repeated rows and rows that share an id
    are judged each by its own text; a null id has a component like any other
    row, which is null only if no member has an id. Other columns are ignored;
    an empty table gives an empty result.
    """
    marked = session.materialise(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text).alias("fingerprint")), "fingerprints")
    held = session.materialise(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows")), "distinct-fingerprints")
    groups = connected_components(near_pairs(held)).withColumnRenamed("node", "fingerprint")
    labelled = held.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = session.materialise(labelled.join(least, "component").select("fingerprint", "rows", "component_id"), "labels")
    joined = join_by_frequency(marked, labels, "fingerprint", "rows")
    return joined.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
