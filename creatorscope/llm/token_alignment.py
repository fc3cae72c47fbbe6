"""Which tokens of two tokenizers stand for the same bytes of a text.

1. **Links.** The tokens of either tokenizer tile the bytes of a text. In an
   incidence matrix of tokens and bytes, row ``i`` marks the bytes of token ``i``.
   The product of one matrix with the other's transpose, taken row by row, has an
   entry for each two tokens that overlap. Tokens up to a place where both
   tokenizers end one form a group; the product of the incidence matrices of
   tokens and groups links all tokens of a group instead.
2. **Counts.** Links are counted by their pair of ids over the whole corpus.
3. **Lookup.** Each document's links are then looked up in these counts. The most
   common pairs, a fixed number, go to every task; the few links whose pair is not
   among them meet their counts in a join.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creatorscope import session
from creatorscope.llm import packing

#: Pairs of ids whose counts every task holds, 16 bytes each.
COMMON_PAIRS = 1 << 19
#: Bytes of short texts aligned together, characters of a long text aligned at a time, words encoded
#: as one text, and products of matrix entries formed at a time.
SLICE_BYTES, PART_CHARS, RUN_WORDS, BLOCK_ENTRIES = 1 << 22, 1 << 22, 1 << 12, 1 << 21
#: How byte-level BPE cuts a text before it merges bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{10000}")
#: The spaces that part a text into words which both tokenizers encode on their own.
WORDS = re.compile(r"(?<=\S) (?=\S)")

ALIGNED = "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


@dataclass
class Incidence:
    """A matrix of zeros and ones by compressed rows: those of row ``i`` are in the columns ``columns[heads[i]:heads[i + 1]]``."""

    heads: np.ndarray
    columns: np.ndarray


def product(a: Incidence, b: Incidence) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and column of each entry of ``a`` times ``b``, a block of rows at a time.

    By Gustavson's method: row ``i`` of the product unites the rows of ``b``
    that row ``i`` of ``a`` names.
    """
    width = int(b.columns.max(initial=0)) + 1
    sizes = np.diff(b.heads)[a.columns]
    work = np.r_[0, np.cumsum(sizes)][a.heads]
    at, last = 0, len(a.heads) - 1
    while at < last:
        to = max(at + 1, int(np.searchsorted(work, work[at] + BLOCK_ENTRIES, side="right")) - 1)
        named, n = a.columns[a.heads[at] : a.heads[to]], sizes[a.heads[at] : a.heads[to]]
        rows = np.repeat(np.arange(at, to), np.diff(work[at : to + 1]))
        columns = b.columns[np.arange(len(rows)) + np.repeat(b.heads[named] - (np.cumsum(n) - n), n)]
        places = np.sort(rows * width + columns, kind="stable")
        places = places[packing.run_heads(places)]
        yield places // width, places % width
        at = to


class Tokens:
    """A tokenizer's encoding, and the bytes that each of its ids stands for."""

    def __init__(self, surfaces: list[bytes]):
        self.surfaces = surfaces
        self.sizes = np.array([len(x) for x in surfaces], np.int64)
        self.labels = {end: np.array([f"{i}{end}" for i in range(len(surfaces))], object) for end in ",|;"}

    def ids(self, text: str) -> list[int]:
        """The ids of a space and the text, without special tokens."""
        raise NotImplementedError


class ByteLevelTokens(Tokens):
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

    Its ids must follow the order of its merges. They then serve as ranks for
    ``tiktoken``, which gives the same ids in a fraction of the time.
    """

    def __init__(self, model: bytes):
        told = json.loads(model)
        vocabulary, before = told["model"]["vocab"], told.get("pre_tokenizer") or {}
        merges = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in told["model"]["merges"]]
        if told.get("normalizer") or before.get("type") != "ByteLevel" or not before.get("use_regex", True) or merges != sorted(merges):
            raise ValueError("only byte-level BPE models with ids in the order of their merges are supported")
        # Bytes that print stand for themselves, the others follow from U+0100 on.
        printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printing]
        byte = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {x["content"]: x["id"] for x in told.get("added_tokens", [])}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        surfaces = [b""] * (max(*vocabulary.values(), *special.values()) + 1)
        for token, i in [*ranks.items(), *((token.encode(), i) for token, i in special.items())]:
            surfaces[i] = token
        super().__init__(surfaces)
        self.model = model
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.model.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str) -> list[int]:
        # The faster library fails on white space of a million characters.
        if LONG_SPACE.search(text):
            return self.tokenizer.encode(" " + text, add_special_tokens=False).ids
        return self.encoding.encode_ordinary(" " + text)


class PieceTokens(Tokens):
    """A SentencePiece model that puts a space before each text."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece = lambda i: self.processor.id_to_piece(i)
        super().__init__(
            [bytes([int(piece(i)[3:5], 16)]) if self.processor.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.processor.get_piece_size())]
        )
        if any(b" " in x.lstrip(b" ") for x in self.surfaces):
            raise ValueError("models with pieces that go on into the next word are not supported")

    def ids(self, text: str) -> list[int]:
        return self.processor.encode(text, num_threads=1)


@lru_cache(maxsize=4)
def _tokens(kind: type[Tokens], model: bytes) -> Tokens:
    return kind(model)


def _encode(words: list[str], a: Tokens, b: Tokens) -> Iterator[tuple[int, list[int], list[int]]]:
    """The ids of runs of words by both tokenizers, each run with the number of its words.

    The words are encoded as one text. If a tokenizer does not give its bytes back,
    the run is halved; a single such word has no ids.
    """
    text = " ".join(words)
    found = [tokens.ids(text) for tokens in (a, b)]
    if all(b"".join([t.surfaces[i] for i in ids]) == b" " + text.encode() for t, ids in zip((a, b), found, strict=True)):
        yield len(words), *found
    elif len(words) == 1:
        yield 1, [], []
    else:
        yield from _encode(words[: len(words) // 2], a, b)
        yield from _encode(words[len(words) // 2 :], a, b)


@dataclass
class Aligned:
    """What ``align`` finds for each text; the pairs of text ``i`` are ``pairs[bounds[i]:bounds[i + 1]]``."""

    counts: np.ndarray
    groups: list[str]
    bounds: np.ndarray
    pairs: np.ndarray


def _align_words(words: list[str], a: Tokens, b: Tokens, by: str) -> Aligned:
    """Align each word on its own: the numbers of its tokens, groups and links, its groups as text, and its links."""
    found = []
    for word in words:
        # White space at the end would run into the space before the next word.
        if found and not found[-1][-1][-1:].isspace() and word[-1:].strip() and len(found[-1]) < RUN_WORDS:
            found[-1].append(word)
        else:
            found.append([word])
    runs = [run for group in found for run in _encode(group, a, b)]
    ids_a, ids_b = (np.fromiter(itertools.chain.from_iterable(run[side] for run in runs), np.int64) for side in (1, 2))
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    given = np.repeat([len(run[1]) > 0 for run in runs], [run[0] for run in runs])
    word_ends = np.cumsum(np.array([len(word.encode()) + 1 for word in words]) * given)
    # Both tile the same bytes, so groups end where both have an end.
    group_ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
    word_a, word_b, word_of_group = (np.searchsorted(word_ends, ends) for ends in (ends_a, ends_b, group_ends))

    if by == "bytes":
        size = int(ends_a[-1]) if len(ends_a) else 0
        left = Incidence(np.r_[0, ends_a], np.arange(size))
        right = Incidence(np.arange(size + 1), np.repeat(np.arange(len(ids_b)), b.sizes[ids_b]))
    else:
        left = Incidence(np.arange(len(ids_a) + 1), group_a)
        right = Incidence(np.searchsorted(group_b, np.arange(len(group_ends) + 1)), np.arange(len(ids_b)))
    links = [(word_a[row], ids_a[row] * len(b.sizes) + ids_b[column]) for row, column in product(left, right)]
    linked, pairs = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*links, strict=True) if links else ((), ())))

    # "a1,a2|b1;a3|b2,b3": what follows an id tells whether its side or its group ends there.
    labels = np.empty(len(ids_a) + len(ids_b), object)
    last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
    labels[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = np.where(last_a, a.labels["|"][ids_a], a.labels[","][ids_a])
    labels[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, side="right")] = np.where(last_b, b.labels[";"][ids_b], b.labels[","][ids_b])
    counts = np.stack([np.bincount(x, minlength=len(words)) for x in (word_a, word_b, word_of_group, linked)], 1)
    cuts, labels = np.r_[0, np.cumsum(counts[:, 0] + counts[:, 1])].tolist(), labels.tolist()
    groups = ["".join(labels[i:j])[:-1] for i, j in zip(cuts, cuts[1:], strict=False)]
    return Aligned(counts, groups, np.r_[0, np.cumsum(counts[:, 3])], pairs)


def align(texts: list[str | None], a: Tokens, b: Tokens, by: str = "bytes") -> Aligned:
    """Align the tokens of each text.

    Neither tokenizer joins the sides of a single space between other characters,
    so a text is cut there and each distinct word is encoded and aligned once.
    ``counts`` has the numbers of a and b tokens, groups and links.
    """
    number = defaultdict()
    number.default_factory = number.__len__
    used = [np.fromiter(map(number.__getitem__, WORDS.split(text) if text else ()), np.int64) for text in texts]
    known = _align_words(list(number), a, b, by)
    # A text with a word that is not given back has no tokens.
    used = [x if known.counts[x, 0].all() else x[:0] for x in used]
    words, text_of = np.concatenate(used), np.repeat(np.arange(len(texts)), [len(x) for x in used])
    counts = np.stack([np.bincount(text_of, known.counts[words, k], len(texts)) for k in range(4)], 1).astype(np.int64)
    sizes = known.counts[words, 3]
    pairs = known.pairs[np.arange(sizes.sum()) + np.repeat(known.bounds[words] - (np.cumsum(sizes) - sizes), sizes)]
    groups = [";".join([known.groups[i] for i in x.tolist()]) for x in used]
    return Aligned(counts, groups, np.r_[0, np.cumsum(counts[:, 3])], pairs)


def _align_long(text: str, a: Tokens, b: Tokens, by: str) -> Aligned:
    """``align`` for one text, a part at a time."""
    parts, at = [], 0
    while at < len(text):
        space = WORDS.search(text, at + PART_CHARS)
        parts.append(align([text[at : space.start() if space else None]], a, b, by))
        at = space.end() if space else len(text)
    if not all(part.counts[0, 0] for part in parts):
        return align([None], a, b, by)
    counts = sum(part.counts for part in parts)
    return Aligned(counts, [";".join(part.groups[0] for part in parts)], np.r_[0, counts[:, 3]], np.concatenate([part.pairs for part in parts]))


def _as_columns(found: Aligned, codes: int) -> list[pa.Array]:
    """The columns of ``ALIGNED`` from ``n_a`` on, with each text's equal pairs counted."""
    owner = np.repeat(np.arange(len(found.groups)), np.diff(found.bounds))
    keys, times = np.unique(owner * codes + found.pairs, return_counts=True)
    bounds = pa.array(np.searchsorted(keys // codes, np.arange(len(found.groups) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (keys % codes, times)]
    return [*(pa.array(x) for x in found.counts.T), pa.array(found.groups, pa.string()), *lists]


def vocabulary_size(model: bytes) -> int:
    """How many pieces a SentencePiece model has."""
    return sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()


def read_models(folder: str | None = None) -> tuple[bytes, bytes]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` from a folder, by default that which TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    models = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            models.append(f.read())
    return models[0], models[1]


def align_texts(docs: DataFrame, models: tuple[bytes, bytes], doc_id: str = "doc_id", text: str = "text", by: str = "bytes") -> DataFrame:
    """Align a byte-level BPE tokenizer (a) with a SentencePiece model (b) on a space and each text.

    Returns for every row its ``doc_id`` and a number ``row`` of its own, how many
    tokens, groups and links it has, ``groups`` as ``a1,a2|b1;a3|b2,b3`` and the
    ``pairs`` of ids that are linked, each as ``id_a * size_b + id_b``, with how many
    ``times``. Links join tokens that
    share bytes, or with ``by="groups"`` all tokens of a group. Texts that are null,
    empty or not given back by both tokenizers have no tokens. The strings of
    special tokens are ordinary text. Ids may be null or repeat; other columns are
    ignored, and an empty table gives an empty result.
    """
    a, b = models

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(ByteLevelTokens, a), _tokens(PieceTokens, b)
        for batch in packing.slices(batches, size=SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            found = _align_long(texts[0], *tokens, by) if len(texts) == 1 and texts[0] else align(texts, *tokens, by)
            columns = [batch.column("doc_id"), batch.column("row"), *_as_columns(found, len(tokens[0].sizes) * len(tokens[1].sizes))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(run, ALIGNED)


def count_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """How many links of the corpus hold each ``pair``, and whether that is the most for its b id (``best``)."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = session.materialise(each.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n")), "pair-counts")
    own = F.col("pair") % size_b
    most = counts.groupBy(own.alias("b")).agg(F.max("n").alias("most"))
    # One row for each id of a fixed vocabulary.
    return counts.join(F.broadcast(most), own == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _look_up(pairs: np.ndarray, counts: np.ndarray):
    """``counts`` are negative where the pair is its b id's best."""

    @F.arrow_udf("n_best long, count_sum long, rest array<struct<pair: long, times: long>>")
    def looked_up(links: pa.Array, times: pa.Array) -> pa.Array:
        owner = np.repeat(np.arange(len(links)), links.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        found, n = links.flatten().to_numpy(), times.flatten().to_numpy()
        place = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
        known = pairs[place] == found
        held = np.where(known, counts[place], 0)
        total = lambda x: pa.array(np.diff(np.r_[0, np.cumsum(x)][np.searchsorted(owner, np.arange(len(links) + 1))]))
        rest = pa.StructArray.from_arrays([pa.array(found[~known]), pa.array(n[~known])], ["pair", "times"])
        ends = pa.array(np.searchsorted(owner[~known], np.arange(len(links) + 1)).astype(np.int32))
        return pa.StructArray.from_arrays([total(n * (held < 0)), total(n * np.abs(held)), pa.ListArray.from_arrays(ends, rest)], ["n_best", "count_sum", "rest"])

    return looked_up


def look_up_links(aligned: DataFrame, size_b: int, common: int = COMMON_PAIRS) -> DataFrame:
    """Add what the corpus says about each row's links.

    ``n_best`` is the number of links whose pair is the commonest of its b id, ties
    included, and ``count_sum`` the sum of the pairs' counts over all links.
    ``aligned`` is a stored result of ``align_texts``. ``pairs`` and ``times`` are
    left out of the result.
    """
    counts = session.materialise(count_pairs(aligned, size_b), "pairs")
    signed = F.when(F.col("best"), -F.col("n")).otherwise(F.col("n"))
    known = counts.select("pair", "n", signed.alias("signed")).orderBy(F.desc("n"), "pair").limit(common).toArrow()
    if not len(known):
        return aligned.drop("pairs", "times").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    pairs, held = known["pair"].to_numpy(), known["signed"].to_numpy()
    order = np.argsort(pairs)
    found = aligned.withColumn("_found", _look_up(pairs[order], held[order])("pairs", "times")).drop("pairs", "times")
    found = found.select("*", "_found.*").drop("_found")
    if len(known) < common:
        return found.drop("rest")
    found = session.materialise(found, "links")
    rest = found.select("row", F.explode("rest").alias("link")).select("row", F.col("link.pair").alias("pair"), F.col("link.times").alias("times"))
    rest = rest.join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum"))
    more = lambda column, other: (F.col(column) + F.coalesce(other, F.lit(0))).alias(column)
    kept = [c for c in found.columns if c not in ("n_best", "count_sum", "rest")]
    return found.join(rest, "row", "left").select(*kept, more("n_best", "_best"), more("count_sum", "_sum"))
