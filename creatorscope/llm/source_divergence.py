"""How the vocabularies of a corpus's sources differ, language by language.

Words repeat far more often than texts, so the texts are never tokenised whole:

1. **Chunks.** Each task counts the runs between white space per document, with A-Z
   as a-z, and packs the counts into one row for each language and chunk: its
   occurrences by source, how many documents hold it and, if these are fewer than the
   threshold, which.
2. **Terms.** Each distinct chunk of a language is cut into terms once and these
   are joined back to the counts. The documents that hold its chunks bound how many
   hold a term; only where the threshold lies between the bounds are the distinct
   documents counted. Most chunks are rare and have no term that counts, so a bitmap
   of fixed size keeps their rows from being shuffled.
3. **Shares.** Every source and every language gives each kept term a smoothed
   share. Terms that a source lacks all have the same share, so two sources are
   compared by the terms they hold, and the rest is added by number.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorscope import session
from creatorscope.llm import packing

#: Runs of letters; every character beyond ASCII counts as one.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are whole numbers of billionths; so many occurrences are added to each term's.
UNIT, ADDED = 1_000_000_000, 5
#: Counts that a task gathers before it passes them on, rows passed on at a time, and bytes of text split at a time.
HELD_COUNTS, BATCH_ROWS, PIECE_BYTES = 1 << 21, 1 << 15, 1 << 20
#: Words of 64 bits in the bitmap of chunks that every task holds.
BITMAP_WORDS = 1 << 18

_SPACE = re.compile(rb"[\x09-\x0D\x20]")
_COUNTS = "lang string, chunk binary, held long, docs array<long>, sources array<long>, times array<long>"


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a long text at white space."""
    at = 0
    while len(text) - at > PIECE_BYTES and (space := _SPACE.search(text, at + PIECE_BYTES)):
        yield text[at : space.start()]
        at = space.start()
    yield text[at:]


class _Gathered:
    """Chunk counts of the documents seen since the last rows were passed on."""

    def __init__(self):
        self.chunks = defaultdict()
        self.chunks.default_factory = self.chunks.__len__
        self.ids, self.times, self.docs = [], [], []
        self.size = 0

    def add(self, doc: tuple[str, int, int], text: bytes) -> None:
        counts = Counter()
        for piece in _pieces(text.lower()):
            counts.update(piece.split())
        self.ids.append(np.fromiter(map(self.chunks.__getitem__, counts), np.int64, len(counts)))
        self.times.append(np.fromiter(counts.values(), np.int64, len(counts)))
        self.docs.append(doc)
        self.size += len(counts)

    def rows(self, least: int) -> Iterator[pa.RecordBatch]:
        """One row for each language and chunk."""
        if not self.size:
            return
        langs, sources, docs = zip(*self.docs, strict=True)
        langs, lang = np.unique(np.array(langs, object), return_inverse=True)
        sources, source = np.unique(np.array(sources, np.int64), return_inverse=True)
        doc = np.repeat(np.arange(len(docs)), [len(x) for x in self.ids])
        row = np.concatenate(self.ids) * len(langs) + lang[doc]
        order = np.lexsort((source[doc], row))
        row, doc, times = row[order], doc[order], np.concatenate(self.times)[order]
        heads = np.flatnonzero(packing.run_heads(row))
        held = np.diff(np.r_[heads, len(row)])
        shared = np.flatnonzero(packing.run_heads(row, source[doc]))
        few = held < least
        lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(values))
        per_source = np.searchsorted(shared, np.r_[heads[1:], len(row)])
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array(langs[row[heads] % len(langs)], pa.string()),
                pa.array(list(self.chunks), pa.binary()).take(pa.array(row[heads] // len(langs))),
                pa.array(held),
                lists(np.cumsum(held * few), np.array(docs, np.int64)[doc[np.repeat(few, held)]]),
                lists(per_source, sources[source[doc[shared]]]),
                lists(per_source, np.add.reduceat(times, shared)),
            ],
            ["lang", "chunk", "held", "docs", "sources", "times"],
        )
        for at in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _count_chunks(least: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = _Gathered()
        for batch in packing.slices(batches):
            docs = zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "doc")), strict=True)
            for doc, text in zip(docs, batch.column("text").cast(pa.binary()), strict=True):
                gathered.add(doc, text.as_py() or b"")
                if gathered.size > most:
                    yield from gathered.rows(least)
                    gathered = _Gathered()
        yield from gathered.rows(least)

    return run


def terms_of(chunk: str | Column) -> Column:
    """The terms of a chunk in order, repeats included."""
    return F.regexp_extract_all(chunk, F.lit(TERM), F.lit(0))


def of_chunks(counted: DataFrame, chunks: DataFrame) -> DataFrame:
    """The rows of ``counted`` whose chunk is among ``chunks``, and a few others.

    A chunk sets one bit of a bitmap. The more chunks there are, the more others pass,
    so a join has to follow.
    """
    place = F.xxhash64("lang", "chunk")
    marked = lambda rows: rows.withColumn("_word", F.pmod(place, F.lit(BITMAP_WORDS))).withColumn("_bit", F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(place, 58).cast("int")))
    bitmap = marked(chunks.select("lang", "chunk")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    # At most BITMAP_WORDS rows of two numbers.
    return marked(counted).join(F.broadcast(bitmap), "_word").where(F.col("_bits").bitwiseAND(F.col("_bit")) != 0).select(*counted.columns)


def term_counts(docs: DataFrame, least: int) -> DataFrame:
    """Occurrences ``n`` per ``lang``, ``source`` and ``term`` of the terms that ``least`` documents of the language hold.

    ``docs`` has ``lang`` and ``text``, and ``source`` as a number.
    """
    rows = docs.select("lang", "source", "text", F.monotonically_increasing_id().alias("doc"))
    counted = session.materialise(rows.mapInArrow(_count_chunks(least, HELD_COUNTS), _COUNTS), "chunk-counts")
    chunks = counted.groupBy("lang", "chunk").agg(F.sum("held").alias("held"))
    terms = session.materialise(chunks.select("*", F.explode(terms_of(F.col("chunk").cast("string"))).alias("term")), "chunk-terms")

    # Between the most documents that hold one of a term's chunks and the sum over all of them lies the number that hold the term.
    bounds = terms.groupBy("lang", "term").agg(F.max("held").alias("low"), F.sum("held").alias("high")).where(F.col("high") >= least)
    bounds = session.materialise(bounds, "term-bounds")
    doubtful = terms.join(bounds.where(F.col("low") < least), ["lang", "term"]).select("lang", "chunk", "term").distinct()
    doubtful = session.materialise(doubtful, "doubtful-terms")
    holders = of_chunks(counted.select("lang", "chunk", "docs"), doubtful).select("lang", "chunk", F.explode("docs").alias("doc")).join(doubtful, ["lang", "chunk"])
    settled = holders.groupBy("lang", "term").agg(F.count_distinct("doc").alias("docs")).where(F.col("docs") >= least)
    kept = bounds.where(F.col("low") >= least).select("lang", "term").unionByName(settled.select("lang", "term"))

    kept = session.materialise(terms.select("lang", "chunk", "term").join(kept, ["lang", "term"], "left_semi"), "kept-terms")
    found = of_chunks(counted.select("lang", "chunk", "sources", "times"), kept).join(kept, ["lang", "chunk"])
    found = found.select("lang", "term", F.explode(F.arrays_zip("sources", "times")).alias("by"))
    return found.groupBy("lang", F.col("by.sources").alias("source"), "term").agg(F.sum("by.times").alias("n"))


def _share(n: str | int, total: str, terms: str) -> Column:
    """A term's smoothed share, exact at any size: a whole number of billionths plus one."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * cast({n} + {ADDED} as decimal(20, 0))) div cast(greatest({total} + {ADDED} * {terms}, 1) as decimal(20, 0))")


def audit(docs: DataFrame, least: int = 30, top: int = 50, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Compare the sources of each language by the terms that ``least`` of its documents hold.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``,
    the rank being by value within a source and part. In part ``pair`` the item is
    another source of the language and the value the sum of the differences of all
    shares, in billionths; every pair is listed, with 0 if no term is kept. In part
    ``term`` the item is one of the ``top`` terms whose share in the source most
    exceeds that in the whole language.

    A null text, language or source counts as empty. Repeated rows count as
    documents of their own. Other columns are ignored, whatever their names; an
    empty table gives an empty result.
    """
    text_or_empty = lambda column, name: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
    docs = docs.select(text_or_empty(lang, "lang"), text_or_empty(source, "name"), F.col(text).alias("text"))
    # While chunks are counted, sources go by a 64-bit hash of their name.
    docs = docs.withColumn("source", F.xxhash64("name"))
    groups = session.materialise(docs.select("lang", "source", "name").distinct(), "groups")
    counts = term_counts(docs, least).join(groups, ["lang", "source"]).select("lang", F.col("name").alias("source"), "term", "n")
    counts, groups = session.materialise(counts, "term-counts"), groups.select("lang", F.col("name").alias("source"))
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held"))
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = session.materialise(groups.withColumn("absent", _share(0, "total", "terms")), "groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))

    a, b = groups.alias("a"), groups.alias("b")
    pair = [F.col("lang"), F.least("a.source", "b.source").alias("low"), F.greatest("a.source", "b.source").alias("high")]
    # As if the two had no term in common, ...
    apart = F.abs(F.col("a.absent") - F.col("b.absent"))
    lacking = a.join(b, "lang").where("a.source < b.source").select(*pair, ((F.col("a.terms") - F.col("a.held") - F.col("b.held")) * apart).alias("value"))
    levels = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("times")).alias("a")
    alone = levels.join(b, "lang").where("a.source != b.source").select(*pair, (F.col("times") * F.abs(F.col("share") - F.col("b.absent"))).alias("value"))
    # ... and what the terms that both hold change about that.
    x, y = shares.alias("a"), shares.alias("b")
    change = F.abs(F.col("a.share") - F.col("b.share")) - F.abs(F.col("a.share") - F.col("b.absent")) - F.abs(F.col("a.absent") - F.col("b.share")) + apart
    common = x.join(y, ["lang", "term"]).where("a.source < b.source").select(*pair, change.alias("value"))
    sums = lacking.unionByName(alone).unionByName(common).groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("low").alias("source"), F.col("high").alias("item")), F.struct(F.col("high").alias("source"), F.col("low").alias("item"))))
    pairs = sums.select("lang", both.alias("side"), "value").select("lang", "side.source", F.lit("pair").alias("part"), "side.item", "value")

    usual = whole.join(langs, "lang").select("lang", "term", _share("lang_n", "lang_total", "terms").alias("usual"))
    terms = shares.join(usual, ["lang", "term"]).where("share > usual")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", place).unionByName(terms.select("*", place).where(F.col("rank") <= top))
