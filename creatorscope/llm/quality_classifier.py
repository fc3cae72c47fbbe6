"""A quality classifier learnt from overlapping heuristics instead of labels.

1. Labellers vote on each document: good, bad or no opinion.
2. Expectation-maximisation estimates how often each labeller is right about
   good and about bad documents, from the counts of distinct vote patterns
   (at most ``3 ** len(LABELLERS)``, whatever the size of the corpus). This
   gives every pattern a posterior probability of being good.
3. The posteriors train a linear scorer over hashed features, the shares of
   byte trigrams and the votes, on a sample of bounded size. The scorer then
   judges every document by its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, StructField, StructType

from creatorscope import session
from creatorscope.llm import hashing, packing

#: About how many documents the scorer is fitted on, at most.
SAMPLE_DOCS = 5_000
#: The estimate of how a labeller errs on good documents starts from so many votes, half a one of
#: them wrong. Votes on thousands of documents outweigh them; on few, they tell a fault that only
#: one labeller sees from a labeller that errs.
GOOD_VOTES = 50
#: Hashed slots of the byte trigrams.
SLOTS = 2048
#: Each labeller's conditions for the votes bad and good, given a text's measurements;
#: if neither holds it has no opinion.
LABELLERS = {
    "symbols": (lambda m: m["symbols"] > 0.04 * m["chars"], lambda m: m["symbols"] < 0.01 * m["chars"]),
    "capitals": (lambda m: (m["words"] >= 20) & (m["capitals"] > 0.2 * m["chars"]), lambda m: m["capitals"] < 0.1 * m["chars"]),
    "exclamations": (lambda m: m["marks"] > 0.2 * m["words"], lambda m: m["marks"] < 0.05 * m["words"]),
    "stutters": (lambda m: m["stutters"] > 0.2 * m["words"], lambda m: m["stutters"] < 0.05 * m["words"]),
    "lines": (lambda m: (m["repeated_lines"] >= 3) & (m["repeated_lines"] > 0.3 * m["lines"]), lambda m: (m["lines"] > 1) & (m["repeated_lines"] < 0.1 * m["lines"])),
}


@dataclass
class Classifier:
    """A weight for each trigram slot and each labeller's two votes, and a bias."""

    slots: np.ndarray
    votes: np.ndarray
    bias: float


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts that the labellers judge by, for each text.

    ``chars`` are the characters of words, ``capitals`` the capital letters up
    to U+00DE, ``stutters`` the words equal to the one before, and
    ``repeated_lines`` the lines whose words an earlier line of the text has.
    """
    words = hashing.words_of(texts)
    data, owner = words.data, words.texts()
    per_text = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][words.offsets])
    after_c3 = np.r_[False, data[:-1] == 0xC3][: len(data)]
    latin = after_c3 & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))
    # A line is named by the sum of its words' hashes, each turned by its place in the line.
    breaks = np.cumsum(data == 10)[words.starts] if len(data) else words.starts
    heads = np.flatnonzero(packing.run_heads(breaks, owner))
    place = np.arange(len(owner)) - np.repeat(heads, np.diff(np.r_[heads, len(owner)]))
    turned = hashing.mixed(words.hashes + place.astype(np.uint64))
    lines = np.add.reduceat(turned, heads) if len(heads) else turned
    order = np.lexsort((lines, owner[heads]))
    fresh = packing.run_heads(lines[order], owner[heads][order]) if len(heads) else np.zeros(0, bool)
    n = len(texts)
    return {
        "words": words.counts,
        "chars": per_text((data & 0xC0 != 0x80) & (data != 32) & ((data < 9) | (data > 13))),
        "symbols": per_text(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))),
        "capitals": per_text(((data >= 65) & (data <= 90)) | latin),
        "marks": per_text(data == ord("!")),
        "stutters": np.bincount(owner[same], minlength=n),
        "lines": np.bincount(owner[heads], minlength=n),
        "repeated_lines": np.bincount(owner[heads][order][~fresh], minlength=n),
    }


def ballots(texts: pa.Array) -> np.ndarray:
    """The labellers' votes on each text: 1 good, -1 bad, 0 no opinion."""
    measured = measure(texts)
    return np.stack([np.where(bad(measured), -1, np.where(good(measured), 1, 0)) for bad, good in LABELLERS.values()], 1).astype(np.int32)


def _in_slices(texts: pa.Array) -> list[pa.Array]:
    return [part.column("text") for part in packing.slices(iter([pa.record_batch([texts], ["text"])]))]


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.int32()))


@arrow_udf(ArrayType(IntegerType()))
def vote(texts: pa.Array) -> pa.Array:
    return _lists(np.concatenate([ballots(x) for x in _in_slices(texts)]))


@dataclass
class Labellers:
    """What expectation-maximisation finds out about the labellers.

    ``good`` is the probability of being good for each vote pattern; ``on_good`` and
    ``on_bad`` are how often each labeller is right about documents of that class
    on which it has an opinion.
    """

    good: np.ndarray
    on_good: np.ndarray
    on_bad: np.ndarray


def _maximise(patterns: np.ndarray, counts: np.ndarray, faults: int, rounds: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit one class of good documents and ``faults`` classes of bad ones.

    Returns the log-likelihood, each pattern's probability by class, and the
    chance of a bad vote by class and labeller. Starts from the view that one bad
    vote makes a document bad, which also fixes which class is the good one; the
    labellers with the most bad votes start with a class of their own.
    """
    bad, voted = patterns < 0, patterns != 0
    kind = np.empty(patterns.shape[1], np.int64)
    kind[np.argsort(-(counts @ bad), kind="stable")] = np.minimum(np.arange(patterns.shape[1]), faults - 1)
    claims = np.stack([bad[:, kind == k].sum(1) for k in range(faults)], 1)
    by_class = np.where(bad.any(1)[:, None], 0.9 * claims / np.maximum(1, claims.sum(1, keepdims=True)), 0.1 / faults)
    by_class = np.concatenate([1 - by_class.sum(1, keepdims=True), by_class], 1)
    believed = np.where(np.arange(faults + 1) > 0, 1, GOOD_VOTES)[:, None]
    for _ in range(rounds):
        held = by_class * counts[:, None]
        shares = (held.sum(0) + 1) / (counts.sum() + faults + 1)
        chance = (held.T @ bad + 0.5) / (held.T @ voted + believed)
        odds = np.log(shares) + bad @ np.log(chance).T + (voted & ~bad) @ np.log(1 - chance).T
        top = odds.max(1, keepdims=True)
        total = top + np.log(np.exp(odds - top).sum(1, keepdims=True))
        by_class = np.exp(odds - total)
    return float(counts @ total[:, 0]), by_class, chance


def judge_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> Labellers:
    """Estimate the labellers' accuracies from how many documents have each distinct vote pattern.

    Labellers are taken to err independently within a class, and one without an
    opinion tells nothing about a document. Bad documents may have faults of several
    kinds, each seen by other labellers, so they may form several classes; how many
    is decided by the Akaike information criterion.
    """
    labellers = patterns.shape[1]
    fits = [_maximise(patterns, counts, faults, rounds) for faults in range(1, labellers + 1)]
    sizes = [(faults + 1) * (labellers + 1) - 1 for faults in range(1, labellers + 1)]
    _, by_class, _ = max(zip(fits, sizes, strict=True), key=lambda x: x[0][0] - x[1])[0]
    good = by_class[:, 0]
    rate = lambda weights, votes: (weights @ votes) / np.maximum(1e-9, weights @ (patterns != 0))
    return Labellers(good, rate(counts * good, patterns > 0), rate(counts * (1 - good), patterns < 0))


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each byte trigram within a text, and the text it belongs to."""
    data, offsets = hashing.text_buffers(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    b = data.astype(np.uint32)
    grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) if len(b) > 2 else b[:0]
    inside = owner[:-2] == owner[2:]
    return ((grams * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1))[inside], owner[:-2][inside]


def _shares(texts: pa.Array) -> np.ndarray:
    """Square roots of each text's trigram shares by slot: vectors of length 1."""
    slot, owner = _trigrams(texts)
    counts = np.bincount(owner * SLOTS + slot, minlength=len(texts) * SLOTS).reshape(len(texts), SLOTS)
    return np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))).astype(np.float32)


@arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([x.tobytes() for part in _in_slices(texts) for x in _shares(part)], pa.binary())


def _sides(votes: np.ndarray) -> np.ndarray:
    return np.concatenate([votes > 0, votes < 0], 1).astype(np.float32)


def fit(docs: DataFrame, text: str = "text", sample: int = SAMPLE_DOCS, steps: int = 200) -> Classifier:
    """Learn a classifier from unlabelled documents.

    Vote patterns are counted over all documents. The scorer is fitted on
    about ``sample`` rows, drawn by their place in the table, so equal rows and
    rows without an id are drawn apart.
    """
    voted = session.materialise(docs.select(vote(text).alias("votes")).groupBy("votes").agg(F.count("*").alias("n")), "votes")
    rows = voted.collect()
    if not rows:
        return Classifier(np.zeros(SLOTS, np.float32), np.zeros(2 * len(LABELLERS), np.float32), 0.0)
    patterns, counts = np.array([r.votes for r in rows]), np.array([r.n for r in rows], float)
    good = dict(zip(map(tuple, patterns.tolist()), judge_labellers(patterns, counts).good, strict=True))
    part = min(1.0, sample / counts.sum())
    chosen = docs.where(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 40)) < int(part * (1 << 40)))
    table = chosen.select(_features(text).alias("x"), vote(text).alias("votes")).toArrow()
    if not len(table):
        return Classifier(np.zeros(SLOTS, np.float32), np.zeros(2 * len(LABELLERS), np.float32), 0.0)
    votes = np.array(table["votes"].to_pylist())
    x = np.concatenate([packing.unpacked(table["x"], np.float32).reshape(len(table), SLOTS), _sides(votes)], 1)
    y = np.array([good[tuple(v)] for v in votes.tolist()], np.float32)
    weights, bias, speed, momentum = np.zeros(x.shape[1], np.float32), 0.0, 0.5, np.zeros(x.shape[1], np.float32)
    balance = np.where(y > 0.5, 0.5 / max(y.mean(), 0.01), 0.5 / max(1 - y.mean(), 0.01))
    for _ in range(steps):
        error = (1 / (1 + np.exp(-(x @ weights + bias))) - y) * balance / len(y)
        momentum = 0.9 * momentum + x.T @ error + 1e-4 * weights
        weights -= speed * momentum
        bias -= speed * error.sum()
    return Classifier(weights[:SLOTS].astype(np.float32), weights[SLOTS:].astype(np.float32), float(bias))


def score(model: Classifier, text: str | Column) -> Column:
    """``votes`` and ``p_good``, the probability of being good, of each whole text."""
    kind = StructType([StructField("votes", ArrayType(IntegerType())), StructField("p_good", DoubleType())])

    @arrow_udf(kind)
    def scored(texts: pa.Array) -> pa.Array:
        parts = []
        for part in _in_slices(texts):
            votes = ballots(part)
            total = (_shares(part) @ model.slots + _sides(votes) @ model.votes + model.bias).astype(np.float64)
            parts.append(pa.StructArray.from_arrays([_lists(votes), pa.array(1 / (1 + np.exp(-total)))], ["votes", "p_good"]))
        return pa.concat_arrays(parts)

    # Marked so that a filter on the score reads its column instead of calling the scorer again.
    return scored.asNondeterministic()(text)


def classify(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Judge every document.

    Returns the rows and columns of ``docs`` with ``votes``, ``p_good`` and
    ``good`` (whether ``p_good`` reaches ``least``), which replace columns of
    the same name. Empty and null texts get no votes but those that hold for
    no words, and are judged by the bias. Repeated rows are judged alike, and ids
    are not looked at, so they may be null or repeat.
    """
    model = fit(docs, text)
    judged = docs.drop("votes", "p_good", "good").withColumn("_judged", score(model, text))
    return judged.select("*", "_judged.*").drop("_judged").withColumn("good", F.col("p_good") >= least)
