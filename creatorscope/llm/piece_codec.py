"""Encode texts into the ids of a SentencePiece model and decode them back.

Encoding is a Viterbi recursion over character positions. Each position keeps
only a pointer to where its last piece began, and pieces have a maximum length,
so the path through any later position leaves the last few positions. As soon
as the paths of all of those meet in one boundary, the ids before it are final:
they are committed and their pointers dropped, however long the text is.

The pieces that end at a position come from an automaton over all pieces
(Aho and Corasick), which reads each character once. What makes a path survive
depends on the model's kind:

- *unigram*: the best sum of piece scores, as in the usual recursion;
- *BPE*: every prefix has exactly one encoding, the one in which each two
  neighbouring pieces would also result from merging their joined characters.
  So a piece extends a path if it is compatible with the path's last piece.
  This gives the same ids as carrying out the merges over the whole text.

No piece holds a word start after another character, and none holds a
character that the model lacks. All paths meet there, so the stretches between
such places are encoded on their own, each distinct one once. Long stretches are
also cut between characters that stand side by side in no piece. The paths of
many short stretches are carried on together, a character at a time.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from operator import add
from sys import getsizeof

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2

from creatorscope.llm import packing

#: The character that stands for a space in pieces.
SPACE = "▁"
#: Bytes that a worker process remembers of solved steps, all kinds together, and what an entry takes beside its key and value.
REMEMBERED_BYTES, ENTRY_BYTES = 64 << 20, 120
#: Text bytes whose distinct stretches are encoded once, and short stretches carried on together.
SLICE_BYTES, BLOCK_STRETCHES = 1 << 22, 1 << 16
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6


class _Budget:
    """The memory that several caches share.

    When half of it is used, all of them start afresh and keep what they had as
    their older half, from which entries return when they are used again.
    """

    def __init__(self, most: int):
        self.most, self.used, self.caches = most, 0, []

    def spend(self, size: int) -> None:
        self.used += size
        if 2 * self.used > self.most:
            self.used = 0
            for cache in self.caches:
                cache.older = dict(cache)
                cache.clear()


class _Memory(dict):
    """A cache that computes what it lacks, within a budget."""

    def __init__(self, compute, budget: _Budget):
        super().__init__()
        self.compute, self.older, self.budget = compute, {}, budget
        budget.caches.append(self)

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        self.budget.spend(getsizeof(key) + getsizeof(value) + ENTRY_BYTES)
        self[key] = value
        return value


class PieceCodec:
    """The pieces of one model, with encoding and decoding of single texts."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.kind = proto.trainer_spec.model_type
        if self.kind not in (UNIGRAM, BPE) or any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("only unigram and BPE models without user-defined symbols are supported")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.prefixed = proto.normalizer_spec.add_dummy_prefix
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == BYTE]
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        self.longest = max(map(len, self.ids), default=1)
        characters = set("".join(self.ids))
        foreign = "".join(re.escape(chr(i)) for i in range(128) if chr(i) not in characters)
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        inner = "" if crossing else SPACE
        self.stretches = re.compile(f"[{foreign}]|{SPACE}*[^{inner}{foreign}]+|{SPACE}+" if foreign or inner else "(?s).+")
        self.bigrams = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        # The automaton: its states are the beginnings of pieces, by number. The pieces that a state ends with
        # are its longest one and, from there on, the next shorter one of each; -1 stands for none.
        self.names = [p.piece if p.type == NORMAL else "" for p in proto.pieces]
        self.sizes = np.array([max(1, len(x)) for x in self.names])
        self.beginnings = sorted({x[:i] for x in self.ids for i in range(len(x) + 1)} | {""}, key=len)
        self.states = {x: i for i, x in enumerate(self.beginnings)}
        ending = lambda text, least: next((self.ids[text[i:]] for i in range(least, len(text)) if text[i:] in self.ids), -1)
        self.ending = np.array([ending(x, 0) for x in self.beginnings])
        self.shorter = np.array([ending(x, 1) for x in self.names])
        budget = _Budget(REMEMBERED_BYTES)
        self.edges = _Memory(self._edges, budget)
        self.compatible = _Memory(self._compatible, budget)
        self.next = _Memory(self._next, budget)
        self.surfaces = [
            bytes([self.bytes.index(i)]) if p.type == BYTE else b"" if p.type == CONTROL else " ⁇ ".encode() if p.type == UNKNOWN else p.piece.replace(SPACE, " ").encode()
            for i, p in enumerate(proto.pieces)
        ]

    def _edges(self, piece: str) -> tuple[tuple[tuple[str, float], ...], tuple[tuple[str, float], ...]] | None:
        """How the last and the first part of a piece grow while its characters are merged.

        Each is a list of parts with the time at which the part is merged away;
        a merge's time is its rank or that of the latest merge it needs. None
        if merging does not lead to the piece.
        """
        parts, times = list(piece), [-np.inf] * len(piece)
        last, first = [], []
        while len(parts) > 1:
            ranks = [(-self.scores[p], i) for i, p in enumerate(map("".join, zip(parts, parts[1:], strict=False))) if p in self.scores]
            if not ranks:
                return None
            rank, at = min(ranks)
            time = max(rank, times[at], times[at + 1])
            if at == 0:
                first.append((parts[0], time))
            if at == len(parts) - 2:
                last.append((parts[-1], time))
            parts[at : at + 2], times[at : at + 2] = [parts[at] + parts[at + 1]], [time]
        return (*last, (piece, np.inf)), (*first, (piece, np.inf))

    def _compatible(self, pair: int) -> bool:
        """Whether merging the characters of two pieces leads to these two pieces.

        The first is the unknown piece where a text starts and after a character that the model lacks.
        It does unless, at some time, joining the parts on either side of the
        border has a better rank than the merges that would take them away.
        """
        first, second = divmod(pair, len(self.names))
        before, after = self.edges[self.names[first]], self.edges[self.names[second]]
        if before is None or after is None:
            return False
        if first == self.unknown:
            return True
        i = j = 0
        while True:
            (left, left_until), (right, right_until) = before[0][i], after[1][j]
            rank = -self.scores.get(left + right, -np.inf)
            if rank < left_until and rank <= right_until and rank < np.inf:
                return False
            if left_until == right_until == np.inf:
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1

    def _next(self, move: int) -> int:
        """The state after a state and a character, which ``move`` holds in its upper and lower bits."""
        text = self.beginnings[move >> 21] + chr(move & 0x1FFFFF)
        return next(self.states[text[i:]] for i in range(len(text) + 1) if text[i:] in self.states)

    def _encode_stretch(self, text: str) -> bytes:
        """The ids of a stretch, committed as soon as they are final."""
        extend = self._best_pieces if self.kind == UNIGRAM else self._only_pieces
        # For each position that is not yet final, the last piece of its path and the path's score.
        ids, last, scores, state, base, window = array("i"), [self.unknown], [0.0], 0, 0, 8 * self.longest
        for at in range(0, len(text), window):
            state = extend(text[at : at + window], state, last, scores)
            boundary = len(last) - 1 if at + window >= len(text) else self._meeting(last)
            ids.extend(self._committed(text[base : base + boundary], last))
            base += boundary
            del last[:boundary], scores[:boundary]
        return ids.tobytes()

    def _best_pieces(self, text: str, state: int, last: list[int], scores: list[float]) -> int:
        """Carry the best-scoring paths on over a text."""
        for character in text:
            state = self.next[state << 21 | ord(character)]
            best, chosen = (-np.inf if character in self.ids else scores[-1] + self.unknown_score), self.unknown
            piece = self.ending.item(state)
            while piece >= 0:
                if (score := scores[-self.sizes.item(piece)] + self.scores[self.names[piece]]) > best:
                    best, chosen = score, piece
                piece = self.shorter.item(piece)
            last.append(chosen)
            scores.append(best)
        return state

    def _only_pieces(self, text: str, state: int, last: list[int], scores: list[float]) -> int:
        """Carry the only valid paths on over a text; they need no scores."""
        for character in text:
            state = self.next[state << 21 | ord(character)]
            piece = self.ending.item(state)
            while piece >= 0 and not self.compatible[last[-self.sizes.item(piece)] * len(self.names) + piece]:
                piece = self.shorter.item(piece)
            last.append(piece if piece >= 0 else self.unknown)
        return state

    def _meeting(self, last: list[int]) -> int:
        """The boundary where the paths of all positions that can still be extended meet."""
        end = len(last) - 1
        paths = set(range(end - self.longest + 1, end + 1))
        while len(paths) > 1:
            furthest = max(paths)
            paths.remove(furthest)
            paths.add(max(0, furthest - self.sizes.item(last[furthest])))
        return paths.pop()

    def _committed(self, text: str, last: list[int]) -> list[int]:
        """The ids of the path through a text."""
        ids, end = [], len(text)
        while end > 0:
            piece = last[end]
            ids += [self.bytes[b] for b in reversed(text[end - 1].encode())] if piece == self.unknown and self.bytes else [piece]
            end -= self.sizes.item(piece)
        return ids[::-1]

    def _encode_short(self, texts: list[str]) -> list[bytes]:
        """``_encode_stretch`` for many short texts in falling order of length, with the paths of all carried on together."""
        characters = np.array(texts).view(np.uint32).reshape(len(texts), -1)
        sizes = np.array([len(x) for x in texts])
        last = np.full((characters.shape[1] + 1, len(texts)), self.unknown, np.int32)
        states = np.zeros(len(texts), np.int64)
        for at in range(characters.shape[1]):
            n = int(np.searchsorted(-sizes, -at))
            states = _looked_up(self.next, states[:n] << 21 | characters[:n, at])
            pieces = self.ending[states]
            open = np.flatnonzero(pieces >= 0)
            while len(open):
                piece = pieces[open]
                fits = _looked_up(self.compatible, last[at + 1 - self.sizes[piece], open].astype(np.int64) * len(self.names) + piece)
                open = open[fits == 0]
                pieces[open] = self.shorter[pieces[open]]
                open = open[pieces[open] >= 0]
            last[at + 1, :n] = np.where(pieces >= 0, pieces, self.unknown)

        # Each path, from its end: a piece stands where its last character is.
        paths, open, ends = np.full(characters.shape, -1, np.int32), np.arange(len(texts)), sizes
        while len(open):
            piece = last[ends, open]
            paths[open, ends - 1] = piece
            ends = ends - self.sizes[piece]
            open, ends = open[ends > 0], ends[ends > 0]
        ids, cuts = paths[paths >= 0].tobytes(), np.r_[0, np.cumsum(4 * (paths >= 0).sum(1))].tolist()
        found = [ids[start:end] for start, end in zip(cuts, cuts[1:], strict=False)]
        # Characters that the model lacks may take several ids.
        for i in np.flatnonzero((paths == self.unknown).any(1)).tolist():
            found[i] = self._encode_stretch(texts[i])
        return found

    def _parts(self, text: str) -> list[str]:
        """Cut a text between characters that stand side by side in no piece."""
        bigrams = self.bigrams
        cuts = [i for i, pair in enumerate(map(add, text, text[1:]), 1) if pair not in bigrams]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """``encode`` for several texts, whose distinct stretches are encoded once."""
        parts = [self.stretches.findall(self.processor.Normalize(text)) for text in texts]
        stretches = set().union(*parts)
        cut = {x: self._parts(x) for x in stretches if len(x) > 2 * self.longest}
        stretches = sorted((stretches - cut.keys()).union(*cut.values()), key=len, reverse=True)
        long = len(stretches) if self.kind == UNIGRAM else bisect_left(stretches, -2 * self.longest, key=lambda x: -len(x))
        ids = {x: self._encode_stretch(x) for x in stretches[:long]}
        for at in range(long, len(stretches), BLOCK_STRETCHES):
            short = stretches[at : at + BLOCK_STRETCHES]
            ids.update(zip(short, self._encode_short(short), strict=True))
        ids.update({x: b"".join(map(ids.__getitem__, inner)) for x, inner in cut.items()})
        return [b"".join(map(ids.__getitem__, x)) for x in parts]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join([self.surfaces[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text.startswith(" ") else text


def _looked_up(memory: _Memory, keys: np.ndarray) -> np.ndarray:
    """The value of each key, with equal keys looked up once."""
    keys, places = np.unique(keys, return_inverse=True)
    return np.fromiter(map(memory.__getitem__, keys.tolist()), np.int64, len(keys))[places]


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _encoded(texts: pa.Array, codec: PieceCodec) -> pa.Array:
    found = iter(codec.encode_all(texts.drop_null().to_pylist()))
    parts = [next(found) if valid else None for valid in texts.is_valid().to_pylist()]
    offsets = np.r_[0, np.cumsum([len(x or b"") // 4 for x in parts])].astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(x or b"" for x in parts), np.int32))
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array([x is None for x in parts], pa.bool_()))


def encode(text: str | Column, model: bytes) -> Column:
    """The piece ids of each text, an empty list for an empty text and null for null."""

    @arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # A slice at a time, as the ids of a whole batch take several times its memory while they are put together.
            slices = packing.slices(iter([pa.record_batch([texts], ["text"])]), size=SLICE_BYTES)
            yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(_encoded(part.column("text"), codec(model)) for part in slices)])

    return encoded(text)


def decode(ids: str | Column, model: bytes) -> Column:
    """The text that each list of piece ids stands for; null for null."""

    @arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return pa.array([None if not x.is_valid else codec(model).decode(x.values.to_numpy()) for x in ids], pa.string())

    return decoded(ids)
