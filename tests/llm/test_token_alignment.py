"""The alignment of two tokenizers against a plain computation over byte positions."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from creatorscope import session
from creatorscope.llm import token_alignment
from tests.llm.texts import documents

SCHEMA = "doc_id long, text string, pairs string, row int"


def _byte_table() -> dict[str, int]:
    """The characters that a byte-level vocabulary writes bytes with."""
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    table, n = {}, 0
    for b in range(256):
        table[chr(b if b in printing else 256 + n)] = b
        n += b not in printing
    return table


@pytest.fixture(scope="module")
def aligned():
    """The tokens of a text by both tokenizers, as lists of (id, bytes)."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    table = _byte_table()

    def run(text):
        if not text:
            return [], []
        x = [(i, bytes(table[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        y = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
        whole = [b"".join(t for _, t in z) for z in (x, y)]
        return (x, y) if whole[0] == whole[1] == (" " + text).encode() else ([], [])

    return run


def _spans(tokens):
    at, out = 0, []
    for i, text in tokens:
        out.append((i, at, at + len(text)))
        at += len(text)
    return out


def _expected(texts, tokens_of, by):
    found = []
    for text in texts:
        a, b = map(_spans, tokens_of(text))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[[s for s in side if (ends[g - 1] if g else 0) < s[2] <= ends[g]] for side in (a, b)] for g in range(len(ends))]
        pairs = [(x, y) for own_a, own_b in groups for x in own_a for y in own_b]
        links = [(x[0], y[0]) for x, y in pairs if by == "groups" or (x[1] < y[2] and y[1] < x[2])]
        found.append((len(a), len(b), len(ends), links, ";".join("|".join(",".join(str(s[0]) for s in side) for side in group) for group in groups)))
    counts = Counter(link for *_, links, _ in found for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*x[:3], len(x[3]), x[4], sum(counts[k] == best[k[1]] for k in x[3]), sum(counts[k] for k in x[3])) for x in found]


def _rows():
    texts = [t for _, t, *_ in documents() if t is None or len(t) < 1500]
    texts += ["<|endoftext|> and </s> <unk>", "a▁b", " leading", "tail \n", "\t\ttabs", "日本語のテキスト", "été", "\x00 nul", "…" * 40, "hello hello", "don't", "1234567 12"]
    return [(i if i % 7 else None, text, "p", 1) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("by", "common"), [("bytes", 1 << 19), ("bytes", 20), ("groups", 1 << 19)])
def test_tokens_are_linked_by_their_bytes(spark, aligned, by, common):
    rows = _rows()
    models = token_alignment.read_models()
    stored = session.materialise(token_alignment.align_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), models, by=by))
    got = token_alignment.look_up_links(stored, token_alignment.vocabulary_size(models[1]), common).collect()
    want = [(i, *x) for (i, *_), x in zip(rows, _expected([t for _, t, *_ in rows], aligned, by), strict=True)]
    key = lambda x: (x[0] is None, x[0] or 0, x[1:])
    assert sorted(((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in got), key=key) == sorted(want, key=key)


def test_long_texts_are_aligned_in_parts(monkeypatch):
    text = "Some words, it's said, don't end. " * 40 + "x" * 300 + " and  more\n words" * 30
    a, b = (token_alignment._tokens(kind, model) for kind, model in zip((token_alignment.ByteLevelTokens, token_alignment.PieceTokens), token_alignment.read_models(), strict=True))
    whole = token_alignment.align([text], a, b)
    monkeypatch.setattr(token_alignment, "PART_CHARS", 50)
    monkeypatch.setattr(token_alignment, "BLOCK_ENTRIES", 64)
    monkeypatch.setattr(token_alignment, "RUN_WORDS", 3)
    parts = token_alignment._align_long(text, a, b, "bytes")
    assert parts.groups == whole.groups and parts.counts.tolist() == whole.counts.tolist()
    assert sorted(parts.pairs) == sorted(whole.pairs)


@pytest.mark.parametrize("text", [" " * 1_200_000, "a" + "\n \t" * 400_000 + "b", "x" * 100_000, "漢字かな" * 20_000])
def test_long_runs_without_words_are_encoded(text):
    a, b = (token_alignment._tokens(kind, model) for kind, model in zip((token_alignment.ByteLevelTokens, token_alignment.PieceTokens), token_alignment.read_models(), strict=True))
    found = token_alignment._align_long(text, a, b, "bytes")
    assert found.counts[0].tolist()[:2] == [len(a.ids(text)), len(b.ids(text))] and found.counts[0, 3] == len(found.pairs)


def test_an_empty_table_gives_an_empty_result(spark):
    stored = session.materialise(token_alignment.align_texts(spark.createDataFrame([], SCHEMA), token_alignment.read_models()))
    assert token_alignment.look_up_links(stored, 32_000).collect() == []


def test_models_are_read_from_a_folder():
    models = token_alignment.read_models(os.environ["TOKENIZER_DIR"])
    assert json.loads(models[0])["model"]["type"] == "BPE" and models == token_alignment.read_models()
