"""A hidden Markov language model over words, trained and applied on Spark.

Latent states emit word classes (hashed word endings) and a class emits its
words by their corpus counts, so the chance of a word in a state is the product
of the two. The transition and emission tables have a fixed size; the word
counts grow with the corpus and never leave the executors.

1. Texts become *blocks* of bounded size: each document as numbers into the
   block's own word list. Blocks are written once and read by every later step.
2. Word lists are exchanged in packed buckets: every word's training count is
   summed over all blocks and returned to the blocks that hold the word.
3. Baum-Welch: tasks run the forward and backward recursions over the training
   documents; Spark sums the expected counts by word class. Long documents are cut
   into stretches that are solved side by side, with the exact states carried over
   the cuts.
4. The scaled forward recursion over each whole document gives its exact
   likelihood under the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorscope import session
from creatorscope.llm import hashing, packing

STATES = 6
#: Hashed word classes; one more stands for the end of a document.
CLASSES = 4096
END = CLASSES
BLOCK_TOKENS = 1_000_000
#: Words that the recursions of training go through one after another, and stretches of so many words taken at once.
STRETCH, STRETCHES_AT_ONCE = 64, 4096
#: Training ends when a round makes a token less likelier than this.
LEAST_GAIN = 0.002
#: Added to each word's count, so that unseen words have a chance.
EXTRA = 0.1

_BLOCK = "block long, docs binary, held binary, lengths binary, tokens binary, words binary, counts binary, classes binary"


def word_classes(words: hashing.Words) -> np.ndarray:
    """The class of each word: a hash of its last three bytes in lower case and whether there are more."""
    lower = words.data | np.where((words.data >= 65) & (words.data <= 90), 32, 0).astype(np.uint8)
    size = words.ends - words.starts
    ending = np.minimum(size, 4).astype(np.uint64)
    for back in (1, 2, 3):
        at = np.maximum(words.ends - back, 0)
        ending = ending << np.uint64(8) | np.where(size >= back, lower[at], 0).astype(np.uint64)
    return (hashing.mixed(ending) >> np.uint64(52)).astype(np.int32)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of up to ``BLOCK_TOKENS`` tokens; the word list is ordered by hash."""
    held: list[tuple[np.ndarray, ...]] = []
    made = 0

    def block() -> pa.RecordBatch:
        nonlocal made
        docs, out, lengths, hashes, classes = (np.concatenate(x) for x in zip(*held, strict=True))
        words, first, tokens = np.unique(hashes, return_index=True, return_inverse=True)
        counts = np.bincount(tokens, weights=np.repeat(~out, lengths), minlength=len(words))
        columns = [docs, out, lengths.astype(np.int32), tokens.astype(np.int32), words, counts.astype(np.int64), classes[first].astype(np.int16)]
        number = TaskContext.get().partitionId() << 32 | made
        made += 1
        held.clear()
        return pa.record_batch([pa.array([number], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in columns)], [x.split()[0] for x in _BLOCK.split(", ")])

    for part in packing.slices(batches):
        words = hashing.words_of(part.column("text"), lower=True)
        held.append((part.column("doc").to_numpy(), part.column("held").to_numpy(zero_copy_only=False), words.counts, words.hashes, word_classes(words)))
        if sum(len(x[3]) for x in held) >= BLOCK_TOKENS:
            yield block()
    if held:
        yield block()


def _send_words(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                read = lambda name, kind: np.frombuffer(batch.column(name)[i].as_py(), kind)  # the row at hand
                words = read("words", np.uint64)
                packed = packing.by_bucket(words, bits, {"words": words, "counts": read("counts", np.int64).astype(np.int32), "classes": read("classes", np.int16)})
                block = pa.array(np.full(len(packed), batch.column("block")[i].as_py()), pa.int64())
                yield pa.RecordBatch.from_arrays([*packed.columns, block], ["bucket", "words", "counts", "classes", "block"])

    return run


def _sum_words(bucket: pa.Table) -> pa.Table:
    """Total each word over the blocks; a last row holds the tokens and distinct words of each class."""
    words, counts = packing.unpacked(bucket["words"], np.uint64), packing.unpacked(bucket["counts"], np.int32)
    distinct, first, place = np.unique(words, return_index=True, return_inverse=True)
    totals = np.bincount(place, weights=counts, minlength=len(distinct))
    classes = packing.unpacked(bucket["classes"], np.int16)[first]
    sums = np.stack([np.bincount(classes, totals, CLASSES), np.bincount(classes, totals > 0, CLASSES)])
    cuts = np.r_[0, np.cumsum([len(x.as_py()) // 8 for x in bucket["words"]])]
    number = bucket["bucket"][0].as_py()
    return pa.table(
        {
            "block": pa.chunked_array([*bucket["block"].chunks, pa.nulls(1, pa.int64())]),
            "bucket": pa.array(np.full(len(bucket) + 1, number), pa.int32()),
            "totals": pa.chunked_array([packing.binary_runs(totals[place].astype(np.int64), cuts), pa.array([sums.tobytes()], pa.binary())]),
        }
    )


@dataclass
class Model:
    """Start, transition and emission probabilities, and the class sums of the training words."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    train_docs: int

    @property
    def extra(self) -> np.ndarray:
        """What is added to the count of each class for its words, seen and unseen, and to that of the end."""
        return EXTRA * np.r_[self.class_words + 1, 1]


def first_model(class_tokens: np.ndarray, class_words: np.ndarray, train_docs: int) -> Model:
    """States that tend to stay and differ at random in the classes they prefer."""
    noise = np.exp(np.random.default_rng(7).normal(0, 1, (STATES, CLASSES + 1)))
    emits = noise * (np.r_[class_tokens, train_docs] + EXTRA * np.r_[class_words + 1, 1])
    moves = np.full((STATES, STATES), 0.03 / (STATES - 1)) + np.eye(STATES) * (0.97 - 0.03 / (STATES - 1))
    return Model(np.full(STATES, 1 / STATES), moves, emits / emits.sum(1, keepdims=True), class_tokens, class_words, train_docs)


@dataclass
class Stretches:
    """Documents cut into stretches of ``STRETCH`` classes, as columns; -1 pads the last one of each.

    ``place`` is a stretch's number within its document and ``last`` marks a document's last one.
    """

    classes: np.ndarray
    place: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, classes: np.ndarray, lengths: np.ndarray) -> Stretches:
        n = -(-lengths // STRETCH)
        ends = np.cumsum(n)
        place = np.arange(ends[-1] if len(n) else 0) - np.repeat(ends - n, n)
        padded = np.full(len(place) * STRETCH, -1, np.int32)
        before = np.cumsum(lengths) - lengths
        padded[np.arange(len(classes)) + np.repeat((ends - n) * STRETCH - before, lengths)] = classes
        last = np.zeros(len(place), bool)
        last[ends - 1] = True
        return cls(np.ascontiguousarray(padded.reshape(-1, STRETCH).T), place, last)


def _borders(model: Model, emits: np.ndarray, part: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """The forward state before each stretch and the backward state after it.

    What a stretch does to any state is one matrix, the product of its steps.
    These are found for all stretches at once; only the matrices are then
    followed from one end of a document to the other.
    """
    moves, n = model.moves.astype(np.float32), len(part.place)
    # Only the proportions between states count here; rare classes would soon take the products to zero.
    emits = emits / emits.max(1, keepdims=True)
    passed = np.empty((n, STATES, STATES), np.float32)
    for at in range(0, n, STRETCHES_AT_ONCE):
        classes = part.classes[:, at : at + STRETCHES_AT_ONCE]
        step = np.where(part.place[at : at + STRETCHES_AT_ONCE, None, None] == 0, np.eye(STATES, dtype=np.float32), moves) * emits[classes[0]][:, None]
        for t in range(1, len(classes)):
            step = (step.reshape(-1, STATES) @ moves).reshape(step.shape) * emits[classes[t]][:, None]
            if t % 2 == 0:
                step /= step.max((1, 2), keepdims=True)
        passed[at : at + STRETCHES_AT_ONCE] = step / step.max((1, 2), keepdims=True)
    before, after = np.tile(model.start.astype(np.float32), (n, 1)), np.ones((n, STATES), np.float32)
    order = np.argsort(part.place, kind="stable")
    cuts = np.searchsorted(part.place[order], np.arange(1, part.place.max(initial=0) + 2))
    later = [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    for here in later:
        state = np.einsum("ni,nij->nj", before[here - 1], passed[here - 1])
        before[here] = state / state.sum(1, keepdims=True)
    for here in reversed(later):
        state = np.einsum("nij,nj->ni", passed[here], after[here])
        after[here - 1] = state / state.sum(1, keepdims=True)
    return before, after


def expected_counts(model: Model, part: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, moves and emissions (class by state) over whole documents, and their log-likelihood."""
    emits, moves = np.vstack([model.emits.T, np.ones(STATES)]).astype(np.float32), model.moves.astype(np.float32)
    before, after = _borders(model, emits, part)
    started, moved, emitted, likelihood = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES + 2, STATES)), 0.0
    for at in range(0, len(before), STRETCHES_AT_ONCE):
        classes, first = part.classes[:, at : at + STRETCHES_AT_ONCE], part.place[at : at + STRETCHES_AT_ONCE] == 0
        steps, n = classes.shape
        forward, scale = np.empty((steps + 1, n, STATES), np.float32), np.empty((steps, n, 1), np.float32)
        state = forward[0] = before[at : at + STRETCHES_AT_ONCE]
        for t in range(steps):
            state = np.where(first[:, None], state, state @ moves) if t == 0 else state @ moves
            state = state * emits[classes[t]]
            scale[t] = state.sum(1, keepdims=True)
            state = forward[t + 1] = state / scale[t]
        likelihood += float(np.log(scale, dtype=np.float64).sum())
        backward = after[at : at + STRETCHES_AT_ONCE]
        backward = backward / (backward * state).sum(1, keepdims=True)
        for t in range(steps - 1, -1, -1):
            there = forward[t + 1] * backward
            step = emits[classes[t]] * backward / scale[t]
            inside = (classes[t] >= 0) & ~first if t == 0 else classes[t] >= 0
            moved += model.moves * (forward[t][inside].T @ step[inside])
            backward = step @ moves.T
            forward[t + 1] = there
        started += forward[1][first].sum(0)
        flat = classes.ravel()
        for k in range(STATES):
            emitted[:, k] += np.bincount(np.where(flat < 0, CLASSES + 1, flat), forward[1:, :, k].ravel(), CLASSES + 2)
    return started, moved, emitted[:-1], likelihood


def _sequences(row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of a block's documents, each followed by the end, with bounds and held-out flags."""
    lengths = np.frombuffer(row["lengths"], np.int32).astype(np.int64)
    bounds = np.r_[0, np.cumsum(lengths + 1)]
    out = np.full(bounds[-1], END, np.int32)
    inside = np.ones(bounds[-1], bool)
    inside[bounds[1:] - 1] = False
    out[inside] = np.frombuffer(row["classes"], np.int16)[np.frombuffer(row["tokens"], np.int32)]
    return out, bounds, np.frombuffer(row["held"], np.bool_)


def _expect(model: Model):
    """Task side of a Baum-Welch round: one row per class, the starts and moves of each state, and the log-likelihood."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((CLASSES + 3 + STATES, STATES))
        for batch in batches:
            for row in batch.to_pylist():
                classes, bounds, held = _sequences(row)
                lengths = np.diff(bounds)
                started, moved, emitted, likelihood = expected_counts(model, Stretches.of(classes[np.repeat(~held, lengths)], lengths[~held]))
                sums += np.vstack([emitted, started, moved, np.full(STATES, likelihood)])
        yield pa.record_batch([pa.array(np.arange(len(sums)), pa.int32()), *map(pa.array, sums.T)], ["row", *(f"s{k}" for k in range(STATES))])

    return run


def train(blocks: DataFrame, model: Model, rounds: int, gain: float = LEAST_GAIN) -> Model:
    """Baum-Welch over all training documents; each round's counts are summed by class.

    Ends after ``rounds``, or once a round has made a token less than ``gain`` likelier (as a natural logarithm).
    """
    columns, before = [f"s{k}" for k in range(STATES)], -np.inf
    for _ in range(rounds):
        found = blocks.select("held", "lengths", "tokens", "classes").mapInArrow(_expect(model), "row int, " + ", ".join(f"{c} double" for c in columns))
        rows = found.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).collect()
        sums = np.zeros((CLASSES + 3 + STATES, STATES))
        for row in rows:
            sums[row[0]] = row[1:]
        # Each state takes its share of what is added for unseen words, which thus are as likely as by single word counts.
        emits = sums[: CLASSES + 1].T
        size = emits.sum(1, keepdims=True) + 1
        emits = emits + size / size.sum() * model.extra
        start, moves = sums[CLASSES + 1] + EXTRA, sums[CLASSES + 2 : -1] + EXTRA
        model = Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True), model.class_tokens, model.class_words, model.train_docs)
        likelihood = sums[-1, 0] / max(1, model.class_tokens.sum() + model.train_docs)
        if likelihood - before < gain:
            break
        before = likelihood
    return model


def log10_likelihoods(model: Model, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each class sequence, by the scaled forward recursion over all at once."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    active = len(order) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), side="right")
    emits, out = np.ascontiguousarray(model.emits.T), np.zeros(len(order))
    state = np.broadcast_to(model.start, (len(order), STATES))
    for t, n in enumerate(active):
        state = (state[:n] @ model.moves if t else state[:n]) * emits[classes[starts[:n] + t]]
        total = state.sum(1)
        out[:n] += np.log10(total)
        state /= total[:, None]
    result = np.empty(len(order))
    result[order] = out
    return result


def _score(model: Model):
    """Score a block's documents by the model and by single word counts."""
    tokens, distinct = model.class_tokens.sum() + model.train_docs, model.class_words.sum() + (model.train_docs > 0)
    even = np.log10(tokens + EXTRA * (distinct + 1))
    in_class = np.log10(model.class_tokens + EXTRA * (model.class_words + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                totals = np.frombuffer(b"".join(x["totals"] for x in sorted(row["totals"], key=lambda x: x["bucket"])), np.int64)
                classes, bounds, held = _sequences(row)
                chance = np.log10(totals + EXTRA)
                words, numbers = np.frombuffer(row["tokens"], np.int32), np.frombuffer(row["classes"], np.int16)
                cuts = bounds - np.arange(len(bounds))
                per_doc = lambda values, cuts=cuts, words=words: np.diff(np.r_[0, np.cumsum(values[words])][cuts])
                base = per_doc(chance) + np.log10(model.train_docs + EXTRA) - even * np.diff(bounds)
                score = log10_likelihoods(model, classes, bounds) + per_doc(chance - in_class[numbers])
                known = per_doc((totals > 0).astype(np.int64)) + (model.train_docs > 0)
                yield pa.record_batch(
                    [pa.array(np.frombuffer(row["docs"], np.int64)), pa.array(held), pa.array(np.diff(bounds)), pa.array(known.astype(np.int64)),
                     pa.array(np.full(len(held), int(tokens)), pa.int64()), pa.array(base), pa.array(score)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return run


def score_documents(docs: DataFrame, held_out: Column, rounds: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the documents that are not held out and score them all.

    Returns per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by single smoothed word counts) and
    ``score`` (log10 probability under the model). A-Z count as a-z.

    A null text counts as empty: its only token is the end. Null ids come back
    as null. Repeated rows count as often as they occur. Without training
    documents every word is unseen. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    bits = packing.bucket_bits(spark)
    missing = -(1 << 63)
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(missing)).alias("doc"), F.coalesce(held_out, F.lit(False)).alias("held"), F.col(text).alias("text"))
    path = session.work_folder(spark, "blocks")
    texts.mapInArrow(_to_blocks, _BLOCK).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    sums = session.materialise(
        blocks.select("block", "words", "counts", "classes")
        .mapInArrow(_send_words(bits), "bucket int, words binary, counts binary, classes binary, block long")
        .groupBy("bucket")
        .applyInArrow(_sum_words, "block long, bucket int, totals binary"),
        "word-counts",
    )
    # One row of fixed size per bucket, added up by position.
    parts = sums.where("block is null").select("totals").mapInArrow(_class_sums, "row int, tokens double, words double")
    class_sums = np.zeros((2, CLASSES))
    for row in parts.groupBy("row").agg(F.sum("tokens"), F.sum("words")).collect():
        class_sums[:, row[0]] = row[1:]
    train_docs = texts.where(~F.col("held")).count()
    model = train(blocks, first_model(*class_sums, train_docs), rounds)
    totals = sums.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("bucket", "totals")).alias("totals"))
    scored = blocks.select("block", "docs", "held", "lengths", "tokens", "classes").join(totals, "block", "left")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return scored.withColumn("totals", F.coalesce("totals", F.array())).mapInArrow(_score(model), schema).withColumn(
        "doc_id", F.when(F.col("doc_id") != missing, F.col("doc_id"))
    )


def _class_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((2, CLASSES))
    for batch in batches:
        for x in batch.column("totals"):
            sums += np.frombuffer(x.as_py(), np.float64).reshape(2, -1)
    yield pa.record_batch([pa.array(np.arange(CLASSES), pa.int32()), pa.array(sums[0]), pa.array(sums[1])], ["row", "tokens", "words"])
