"""Remove passages that an earlier document already holds.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. Spark counts
the windows: those whose hash also occurs in a document with a smaller id are
repeated, and repeated windows that overlap or touch merge into maximal
intervals of words, which are cut from the text.

Each task first settles its own repeats, keeping one entry per distinct hash
(with the smallest id), so a passage shared by a third of all documents sends
one entry per task, not one per document. Hashes keep 60 to 64 bits; two
different windows among ``n`` collide with a chance of about ``n**2 / 2**61``
or less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from creatorscope.llm import hashing, packing

#: Windows that a task settles on its own before it sends the rest.
BLOCK_WINDOWS = 500_000
RESULT = "n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string"


def _identity(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Clear the bits that neither the bucket number nor the seven sent bytes hold."""
    spare = max(0, 8 - bits)
    return hashes & np.uint64(~(((1 << spare) - 1) << 56) & 0xFFFFFFFFFFFFFFFF)


def _earliest(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the entries that hold a hash's smallest id (one each), and of those with a larger id."""
    order = np.lexsort((ids, hashes))
    h, d = hashes[order], ids[order]
    heads = packing.run_heads(h)
    least = d[heads][np.cumsum(heads) - 1]
    return order[heads], order[d > least]


def _repeats_by_document(hashes: np.ndarray, ids: np.ndarray) -> tuple[pa.Array, pa.Array]:
    order = np.argsort(ids, kind="stable")
    hashes, ids = hashes[order], ids[order]
    heads = np.flatnonzero(packing.run_heads(ids))
    return pa.array(ids[heads], pa.int64()), packing.binary_runs(hashes, np.r_[heads, len(ids)])


def _windows(size: int, bits: int):
    """Task side: distinct windows as packed entries, and repeats found within the task."""

    def settle(hashes: list[np.ndarray], ids: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        h, d = np.concatenate(hashes), np.concatenate(ids)
        first, repeated = _earliest(h, d)
        first.sort()
        sent = packing.by_bucket(h[first], bits, {"hashes": h[first].view(np.uint8).reshape(-1, 8)[:, : 7 if bits <= 8 else 8], "ids": d[first]})
        yield pa.RecordBatch.from_arrays([*sent.columns, pa.nulls(len(sent), pa.int64())], ["bucket", "hashes", "ids", "doc"])
        if len(repeated):
            doc, found = _repeats_by_document(h[repeated], d[repeated])
            spread = (hashing.mixed(doc.to_numpy().astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(spread), found, pa.nulls(len(doc), pa.binary()), doc], ["bucket", "hashes", "ids", "doc"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, held = [], [], 0
        for part in packing.slices(batches):
            words = hashing.words_of(part.column("text"))
            h, starts = hashing.text_windows(words, size)
            hashes.append(_identity(h, bits))
            ids.append(part.column("doc").to_numpy()[words.texts()[starts]])
            held += len(h)
            if held >= BLOCK_WINDOWS:
                yield from settle(hashes, ids)
                hashes, ids, held = [], [], 0
        if held:
            yield from settle(hashes, ids)

    return run


def _count(bits: int):
    """Bucket side: the windows of each document that start in an earlier one."""

    def run(bucket: pa.Table) -> pa.Table:
        known = bucket.filter(bucket["doc"].is_valid())
        sent = bucket.filter(bucket["doc"].is_null())
        ids = packing.unpacked(sent["ids"], np.int64)
        raw = packing.unpacked(sent["hashes"], np.uint8).reshape(len(ids), 7 if bits <= 8 else 8)
        full = np.zeros((len(ids), 8), np.uint8)
        full[:, : raw.shape[1]] = raw
        hashes = full.view(np.uint64).ravel()
        if raw.shape[1] == 7:
            hashes = hashes | np.uint64(bucket["bucket"][0].as_py() << (64 - bits))
        repeated = _earliest(hashes, ids)[1]
        sizes = [len(x.as_buffer()) // 8 for x in known["hashes"]]
        docs = np.r_[np.repeat(known["doc"].to_numpy(), sizes).astype(np.int64), ids[repeated]]
        found = np.r_[packing.unpacked(known["hashes"], np.uint64), hashes[repeated]]
        return pa.table({"doc": docs, "hash": found.view(np.int64)})

    return run


def _cut_one(words: hashing.Words, t: int, starts: np.ndarray, size: int) -> tuple[list[dict], str]:
    """The removal intervals of text ``t`` and what stays of it.

    ``starts`` are the first words of its repeated windows. A kept stretch
    runs up to the next removed word, so the white space between kept words
    stays as it was.
    """
    low, high = words.bounds[t], words.bounds[t + 1]
    change = np.zeros(high - low + 1, np.int64)
    np.add.at(change, starts - low, 1)
    np.add.at(change, starts - low + size, -1)
    covered = np.r_[False, np.cumsum(change[:-1]) > 0, False]
    turns = np.flatnonzero(covered[1:] != covered[:-1])
    stop = words.offsets[t + 1]
    at = np.r_[words.starts[low:high], stop][turns]
    cuts = np.r_[words.offsets[t], at, stop]
    kept = b"".join(words.data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2], strict=True))
    return [{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2], strict=True)], kept.decode()


def _cut(size: int, bits: int):
    """Cut the repeated windows from each text."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def part_of(texts: pa.Array, repeats: pa.Array) -> pa.StructArray:
        hit = np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False))
        words = hashing.words_of(texts.take(pa.array(hit)))
        hashes, starts = hashing.text_windows(words, size)
        hashes, edges = _identity(hashes, bits), np.searchsorted(starts, words.bounds)
        spans, kept = [[]] * len(texts), texts.fill_null("").to_pylist()
        for i, t in enumerate(hit.tolist()):
            own = slice(edges[i], edges[i + 1])
            found = repeats[t].values.to_numpy().view(np.uint64)
            spans[t], kept[t] = _cut_one(words, i, starts[own][np.isin(hashes[own], found)], size)
        removed = [sum(x["end"] - x["start"] for x in s) for s in spans]
        columns = [pa.array(hashing.word_counts(texts)), pa.array(removed, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "removed", "kept_text"])

    @arrow_udf(RESULT)
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        both = pa.RecordBatch.from_arrays([texts, repeats], ["text", "repeats"])
        return pa.concat_arrays([part_of(x.column("text"), x.column("repeats")) for x in packing.slices(iter([both]))])

    # Marked so that a filter on the results reads their columns instead of cutting each text again in a second Python worker.
    return cut.asNondeterministic()


def remove_repeated_passages(docs: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every run of ``size`` words that also starts in a document with a smaller id.

    Returns the rows and columns of ``docs`` with four more columns (which
    replace columns of the same name): ``n_words``, ``n_removed``, the removed
    word intervals ``removed`` (start included, end not) and ``kept_text``.

    A null text counts as empty. A row with a null id keeps its whole text
    and repeats nothing. Rows that share an id count as one document: they
    do not repeat each other. An empty table gives an empty result.
    """
    bits = packing.bucket_bits(docs.sparkSession)
    sent = (
        docs.where(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
        .mapInArrow(_windows(size, bits), "bucket int, hashes binary, ids binary, doc long")
    )
    repeats = (
        sent.groupBy("bucket")
        .applyInArrow(_count(bits), "doc long, hash long")
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_list("hash").alias("_repeats"))
    )
    joined = docs.join(repeats, F.col(doc_id).cast("long") == F.col("_doc"), "left")
    cut = joined.withColumn("_cut", _cut(size, bits)(F.col(text), F.col("_repeats")))
    result = {c: F.col(f"_cut.{c}") for c in ("n_words", "n_removed", "removed", "kept_text")}
    return cut.withColumns(result).drop("_doc", "_repeats", "_cut")
