"""Exact self-join of documents by the Jaccard similarity of their word n-grams.

Jaccard distance is a metric, so pivots can split the space into regions.
Unrelated texts are all at distance 1 from each other, where no document can
serve as a pivot; the first level therefore takes single shingles as pivots:

1. **Regions.** The shingle space is cut into parts of about 32 shingles per
   document. Two linked documents differ in at most ``h`` shingles, hence in
   at most ``h / parts`` within one part, so the least few shingles of that
   part have one in common. Each of those is a pivot whose region the document
   is replicated to. In a region, documents meet only if the parity sketches
   of the part are close enough (the sketch distance never exceeds the number
   of differing shingles). Regions that share documents form a group.
2. **Regions of pivots.** A group that is too large for a task is split around
   some of its documents, the pivots. Every member goes to the region of its
   nearest pivot. By the triangle inequality, a document linked with it is at
   most twice the join radius farther from that pivot than from its own, so
   members within this window are replicated to the region. Regions that are
   still too large are split again around pivots of their own.
3. **Rings.** Members within the join radius of a pivot are linked with it, hence
   connected, and need not be compared with each other. Where pivots do not
   part the members, as in a dense group of near copies, rings as wide as the
   radius around the pivot do: links lead at most to the next ring. Rings are cut
   into blocks that fit a task, and the innermost only meets the next one.
4. Members that meet are compared on their whole shingle sets.

Equal sets are one node throughout, and each task links what it connects to
the least node only, so a group of copies never yields its pairs and the tasks
that meet it mostly report the same links. All filters are necessary conditions, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorscope import session
from creatorscope.llm import hashing, packing
from creatorscope.llm.joins import join_by_frequency
from creatorscope.operators.graph import connected_components

#: Shingles of a document in one part of the shingle space, on average. With many more of them, the
#: sketches of unrelated parts are often close, and groups grow together as documents are added.
PART_SHINGLES = 32
#: Members of a region that one task compares; large sets count once for each ``MEMBER_SHINGLES``.
TASK_MEMBERS, MEMBER_SHINGLES = 4096, 512
#: Pivots that a region is split around.
PIVOTS = 16


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, ascending, and the bounds between texts.

    A text with fewer than ``size`` words has one shingle, all its words; a
    text without words has none. A-Z count as a-z.
    """
    words = hashing.words_of(texts, lower=True)
    hashes, starts = hashing.text_windows(words, size)
    found, owner = [hashes], [words.texts()[starts]]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            found.append(hashing.windows(words.hashes, n)[words.bounds[short]])
            owner.append(short)
    h, t = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((h, t))
    h, t = h[order], t[order]
    heads = packing.run_heads(h, t)
    return h[heads], np.searchsorted(t[heads], np.arange(len(texts) + 1))


def set_digests(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit hash of each set."""
    sums = np.r_[np.uint64(0), np.cumsum(hashing.mixed(shingles ^ np.uint64(hashing.BYTE_BASE)))]
    return hashing.mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs of ``0..n-1`` that connect whatever ``near`` links, at most ``n - 1`` of them.

    ``near(x, others)`` tells which of ``others`` are linked with ``x``. Nodes
    already reached are not compared again with each other.
    """
    left, queue, links = np.arange(n), [], []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            continue
        x = queue.pop()
        hit = near(x, left)
        if hit.any():
            new = left[hit]
            links.append(np.stack([np.full(len(new), x), new], 1))
            queue.extend(new.tolist())
            left = left[~hit]
    return np.concatenate(links) if links else np.zeros((0, 2), np.int64)


def star_links(n: int, links: np.ndarray) -> np.ndarray:
    """Pairs of the least node that ``links`` connect a node of ``0..n-1`` with, and that node."""
    least = np.arange(n)
    while True:
        lower = np.minimum(least[links[:, 0]], least[links[:, 1]])
        new = least.copy()
        np.minimum.at(new, links.ravel(), np.repeat(lower, 2))
        new = new[new]
        if (new == least).all():
            linked = np.flatnonzero(least < np.arange(n))
            return np.stack([least[linked], linked], 1)
        least = new


def _parts(n: np.ndarray) -> np.ndarray:
    """Into how many parts (a power of two) sets of these sizes are cut."""
    return (1 << np.maximum(0, np.round(np.log2(np.maximum(n, 1) / PART_SHINGLES))).astype(np.int64)).astype(np.int64)


def _region_entries(shingles: np.ndarray, owner: np.ndarray, n: np.ndarray, parts: np.ndarray, least: Fraction) -> tuple[np.ndarray, ...]:
    """Region key, part sketch, set index and allowed differences of each replica."""
    allowed = (n * (least.denominator - least.numerator) // least.numerator) // parts
    part = shingles & (parts[owner] - 1).astype(np.uint64)
    order = np.lexsort((shingles, part, owner))
    h, p, t = shingles[order], part[order], owner[order]
    heads = np.flatnonzero(packing.run_heads(t, p))
    size = np.diff(np.r_[heads, len(h)])
    sketch = np.bitwise_xor.reduceat(np.uint64(1) << ((h >> np.uint64(20)) & np.uint64(63)), heads) if len(h) else h
    run = np.repeat(np.arange(len(heads)), size)
    chosen = np.flatnonzero(np.arange(len(h)) - heads[run] <= allowed[t])
    space = hashing.mixed(p * np.uint64(hashing.WORD_BASE) + parts[t].astype(np.uint64))
    keys, sketches, sets = hashing.mixed(h + space)[chosen], sketch[run][chosen], t[chosen]
    # A part with no more shingles than may differ can be linked to a part that shares none of them.
    full = np.zeros((len(n), int(parts.max(initial=1))), bool)
    full[t[heads[size > allowed[t[heads]]]], p[heads[size > allowed[t[heads]]]].astype(np.int64)] = True
    thin_set, thin_part = np.nonzero(~full & (np.arange(full.shape[1]) < parts[:, None]) & (n > 0)[:, None])
    if len(thin_set):
        own = np.zeros(full.shape, np.uint64)
        own[t[heads], p[heads].astype(np.int64)] = sketch
        keys = np.r_[keys, hashing.mixed(hashing.mixed(thin_part.astype(np.uint64) * np.uint64(hashing.WORD_BASE) + parts[thin_set].astype(np.uint64)))]
        sketches, sets = np.r_[sketches, own[thin_set, thin_part]], np.r_[sets, thin_set]
    return keys, sketches, sets, np.minimum(allowed[sets], 255).astype(np.uint8)


def _to_regions(size: int, least: Fraction, bits: int):
    """Task side: the set of each document, and its replicas packed by region."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packing.slices(batches):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            n, digests = np.diff(bounds), set_digests(shingles, bounds)
            # The documents themselves only pass through the buckets, so copies are dealt out evenly.
            spread = (hashing.mixed(digests.view(np.uint64) + np.arange(len(n), dtype=np.uint64)) >> np.uint64(64 - bits)).astype(np.int32)
            empty = pa.nulls(len(n), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(spread), empty, empty, empty, empty, batch.column("doc"), batch.column("text_hash"), pa.array(n, pa.int64()), pa.array(digests)], _COLUMNS
            )
            once = np.zeros(len(n), bool)
            once[np.unique(digests, return_index=True)[1]] = True
            owner = np.repeat(np.arange(len(n)), n)
            # Sets that can be linked must be cut alike once: from a set's own number of parts to that of its largest partner.
            parts, partner = _parts(n), _parts(n * least.denominator // least.numerator)
            while (members := once & (parts <= partner)).any():
                used = members[owner]
                keys, sketches, sets, allowed = _region_entries(shingles[used], owner[used], np.where(members, n, 0), parts, least)
                packed = packing.by_bucket(keys, bits, {"keys": keys, "sketches": sketches, "digests": digests[sets], "allowed": allowed})
                none = pa.nulls(len(packed), pa.int64())
                yield pa.RecordBatch.from_arrays([*packed.columns, none, none, none, none], _COLUMNS)
                parts = parts * 2

    return run


_COLUMNS = ["bucket", "keys", "sketches", "digests", "allowed", "doc", "text_hash", "n", "digest"]
_SCHEMA = "bucket int, keys binary, sketches binary, digests binary, allowed binary, doc long, text_hash long, n long, digest long"


def _meet(bucket: pa.Table) -> pa.Table:
    """Bucket side: connect the sets that are close in a region; pass the documents' sets on."""
    own = bucket.filter(bucket["keys"].is_null())
    bucket = bucket.filter(bucket["keys"].is_valid())
    keys, sketches = packing.unpacked(bucket["keys"], np.uint64), packing.unpacked(bucket["sketches"], np.uint64)
    digests, allowed = packing.unpacked(bucket["digests"], np.int64), packing.unpacked(bucket["allowed"], np.uint8)
    order = np.lexsort((digests, keys))
    order = order[packing.run_heads(keys[order], digests[order])]
    keys, sketches, digests, allowed = keys[order], sketches[order], digests[order], allowed[order]
    heads = np.flatnonzero(packing.run_heads(keys))
    sizes = np.diff(np.r_[heads, len(keys)])
    near = lambda x, y: np.bitwise_count(sketches[x] ^ sketches[y]) <= np.minimum(allowed[x], allowed[y])
    links = [np.zeros((0, 2), np.int64)]
    small = np.repeat((sizes > 1) & (sizes <= 8), sizes)
    for step in range(1, 8):
        x = np.flatnonzero(small[: len(keys) - step] & (keys[:-step] == keys[step:])) if len(keys) > step else np.zeros(0, np.int64)
        x = x[near(x, x + step)]
        links.append(np.stack([x, x + step], 1))
    for at, n in zip(heads[sizes > 8], sizes[sizes > 8], strict=True):
        links.append(at + spanning_links(n, lambda x, y, at=at: near(at + x, at + y)))
    found = np.unique(digests[star_links(len(keys), np.concatenate(links))], axis=0)
    none = pa.nulls(len(found), pa.int64())
    linked = pa.table([found[:, 0], found[:, 1], none, none, none, none], ["src", "dst", "doc", "text_hash", "n", "digest"])
    none = pa.nulls(len(own), pa.int64())
    return pa.concat_tables([linked, pa.table([none, none, own["doc"], own["text_hash"], own["n"], own["digest"]], linked.column_names)])


def _with_shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packing.slices(batches):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("region"), batch.column("digest"), packing.binary_runs(shingles, bounds)], ["region", "digest", "shingles"]
            )

    return run


class _Sets:
    """The shingle sets that meet in a task."""

    def __init__(self, packed: pa.ChunkedArray, least: Fraction):
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in packed]
        self.least = least
        self.n = np.array([len(x) for x in sets])
        self.bounds = np.r_[0, np.cumsum(self.n)]
        values, self.ids = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(values), np.int64)

    def compare(self, x: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distance of each of ``others`` from ``x``, and whether they are linked."""
        own = self.ids[self.bounds[x] : self.bounds[x + 1]]
        self.marked[own] = 1
        n = self.n[others]
        heads = np.cumsum(n) - n
        rows = np.arange(n.sum()) + np.repeat(self.bounds[others] - heads, n)
        both = np.add.reduceat(self.marked[self.ids[rows]], heads)
        self.marked[own] = 0
        either = self.n[x] + n - both
        return 1 - both / either, both * self.least.denominator >= either * self.least.numerator


def _radius(least: Fraction) -> float:
    """The join radius, rounded up."""
    return 1 - float(least) + 1e-9


def _compare(least: Fraction):
    """Connect the members of a region whose whole sets are similar enough."""

    def run(region: pa.Table) -> pa.Table:
        region = region.sort_by("digest")
        digests, connected = region["digest"].to_numpy(), region["ring"].to_numpy() == 0
        sets = _Sets(region["shingles"], least)
        apart = sets.compare(0, np.arange(len(digests)))[0]

        def near(x: int, others: np.ndarray) -> np.ndarray:
            hit = connected[x] & connected[others]
            close = np.flatnonzero(~hit & (np.abs(apart[others] - apart[x]) <= _radius(least)))
            if len(close):
                hit[close] = sets.compare(x, others[close])[1]
            return hit

        links = digests[star_links(len(digests), spanning_links(len(digests), near))]
        return pa.table([links[:, 0], links[:, 1]], ["src", "dst"])

    return run


_SENT = pa.schema({"region": pa.int64(), "digest": pa.int64(), "shingles": pa.binary(), "before": pa.int64(), "pivot": pa.int64(), "ring": pa.int64()})


def _to_pivots(least: Fraction):
    """Send the members of one part of a region to the regions of its pivots."""

    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by("digest")
        digests, is_pivot = part["digest"].to_numpy(), part["is_pivot"].to_numpy()
        pivots, members = np.flatnonzero(is_pivot), np.flatnonzero(~is_pivot)
        if not len(members):
            return _SENT.empty_table()
        sets = _Sets(part["shingles"], least)
        apart, linked = (np.stack(x) for x in zip(*(sets.compare(p, members) for p in pivots), strict=True))
        # Two linked members meet in the region of the first of their nearest pivots.
        meets = (apart <= apart.min(0) + 2 * _radius(least)) & (np.arange(len(pivots))[:, None] <= apart.argmin(0))
        ring = np.where(linked, 0, np.maximum(1, apart // _radius(least))).astype(np.int64)
        to, row = np.nonzero(meets)
        pivot, sent = digests[pivots[to]], part.take(members[row])
        region = hashing.mixed(sent["region"].to_numpy().view(np.uint64) + hashing.mixed(pivot.view(np.uint64))).view(np.int64)
        return pa.table([pa.array(region), sent["digest"], sent["shingles"], sent["load"], pa.array(pivot), pa.array(ring[meets])], schema=_SENT)

    return run


def _load(shingles: Column) -> Column:
    """As how many members the sets of these sizes count."""
    return F.sum(1 + F.floor(shingles / MEMBER_SHINGLES))


def _split(members: DataFrame, least: Fraction) -> DataFrame:
    """Split regions around pivots; members are dealt into parts, each of which meets all pivots."""
    order = Window.partitionBy("region").orderBy(F.xxhash64("digest", "region"), "digest")
    parts = F.ceil(F.col("load") / TASK_MEMBERS)
    pivots = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIVOTS)
    pivots = pivots.select("region", "digest", "shingles", "load", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.lit(True).alias("is_pivot"))
    dealt = members.select("region", "digest", "shingles", "load", F.pmod(F.xxhash64("digest"), parts).alias("part"), F.lit(False).alias("is_pivot"))
    return dealt.unionByName(pivots).groupBy("region", "part").applyInArrow(_to_pivots(least), "region long, digest long, shingles binary, before long, pivot long, ring long")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Cut the rings of regions into blocks and bring those together between which links may exist."""
    rings = members.groupBy("region", "ring").agg(F.ceil(_load(F.length("shingles") / 8) * 2 / TASK_MEMBERS).alias("blocks"))
    blocks = rings.select("region", "ring", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    a, b = blocks.alias("a"), blocks.alias("b")
    met = a.join(b, "region").where("b.ring > 0 and (b.ring = a.ring + 1 or b.ring = a.ring and b.block >= a.block)")
    sides = F.array_distinct(F.array(F.struct("a.ring", "a.block"), F.struct("b.ring", "b.block")))
    met = met.select("region", F.xxhash64("a.ring", "a.block", "b.ring", "b.block").alias("pair"), F.explode(sides).alias("side")).select("region", "pair", "side.*")
    placed = members.join(rings, ["region", "ring"]).withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")))
    return placed.join(met, ["region", "ring", "block"]).select("region", "pair", "ring", "digest", "shingles")


def links_within(members: DataFrame, least: Fraction) -> DataFrame:
    """Links, as ``src`` and ``dst``, that connect the similar members of each region.

    ``members`` has ``region``, ``digest``, ``shingles`` and ``load``, that of the region.
    """
    members = members.select("*", F.lit(1).cast("long").alias("ring"), F.lit(None).cast("long").alias("before"))
    pair = "src long, dst long"
    found = []
    while True:
        found.append(members.where(F.col("load") <= TASK_MEMBERS).groupBy("region").applyInArrow(_compare(least), pair))
        large = members.where(F.col("load") > TASK_MEMBERS)
        if large.isEmpty():
            return reduce(DataFrame.unionByName, found)
        # Pivots that leave more than half of a region together would not part it next time either.
        dense = F.coalesce(F.col("load") * 2 > F.col("before"), F.lit(False))
        found.append(_in_blocks(large.where(dense)).groupBy("region", "pair").applyInArrow(_compare(least), pair))
        sent = session.materialise(_split(large.where(~dense), least), "pivot-regions")
        found.append(sent.where("ring = 0").select(F.col("pivot").alias("src"), F.col("digest").alias("dst")))
        members = sent.drop("pivot").join(sent.groupBy("region").agg(_load(F.length("shingles") / 8).alias("load")), "region")


def similar_documents(docs: DataFrame, words: int = 5, least: Fraction = Fraction(4, 5), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents connected by links of Jaccard similarity ``least`` or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links, for every row of ``docs``. Documents without words or
    text have no shingles and are linked with nothing. Rows with a null id
    have a null component; rows that share an id share a component if they
    are linked. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    # Four buckets for each one needed, as a bucket is sorted whole in a task's memory.
    bits = packing.bucket_bits(spark) + 2
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    met = session.materialise(
        texts.mapInArrow(_to_regions(words, least, bits), _SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_meet, "src long, dst long, doc long, text_hash long, n long, digest long"),
        "regions",
    )
    sets = met.where("digest is not null").select("doc", "text_hash", "n", "digest")
    groups = session.materialise(connected_components(met.where("src is not null").select("src", "dst")), "groups")
    # An id may be null or shared by different texts, so a set's text is found by its id and its own hash.
    one_each = sets.where("n > 0").groupBy("digest").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "text_hash", "n")).alias("one"))
    chosen = groups.select(F.col("node").alias("digest"), F.col("component").alias("region")).join(one_each, "digest")
    loads = chosen.groupBy("region").agg(_load(F.col("one.n")).alias("load"))
    chosen = chosen.select("region", "digest", F.col("one.doc").alias("_doc"), F.col("one.text_hash").alias("_text_hash"))
    same = (F.col("text_hash") == F.col("_text_hash")) & F.col("doc").eqNullSafe(F.col("_doc"))
    members = texts.join(chosen, same).select("region", "digest", "text").mapInArrow(_with_shingles(words), "region long, digest long, shingles binary")
    members = session.materialise(members.dropDuplicates(["digest"]).join(loads, "region"), "members")
    linked = connected_components(links_within(members, least)).withColumnRenamed("node", "digest")

    distinct = sets.where("n > 0").groupBy("digest").agg(F.min("doc").alias("least"), F.count("*").alias("rows"))
    distinct = session.materialise(distinct.join(linked, "digest", "left").withColumn("component", F.coalesce("component", "digest")), "distinct-sets")
    labels = distinct.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("sets"))
    labels = session.materialise(join_by_frequency(distinct.drop("least"), session.materialise(labels, "labels"), "component", "sets"), "labelled-sets")
    linked = join_by_frequency(sets.where("n > 0"), labels, "digest", "rows").select("doc", "n", F.when(F.col("doc").isNotNull(), F.col("component_id")).alias("component_id"))
    alone = sets.where("n = 0").select("doc", "n", F.col("doc").alias("component_id"))
    return linked.unionByName(alone).select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id")
