"""Piece codec, token files, vector search and quoted threads on small made-up inputs."""

from __future__ import annotations

import random
import re
import sys
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from creatorscope.llm import piece_codec, quoted_threads, token_files, vector_search
from tests.llm.texts import SCHEMA, documents

ODD = ["", " ", "  a  b ", "a\n\tb\r", " x", "🙂🙂", "中文字", "a" * 3000, " " * 100, "ab" * 900 + " " * 40 + "é", "the theme of thesis"]


def _unigram_model() -> bytes:
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = 1
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("▁", -2, 1), ("a", -3, 1), ("b", -3.5, 1), ("ab", -4, 1), ("ba", -4.2, 1), ("▁ab", -5, 1), ("aba", -6.1, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    return model.SerializeToString()


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_ids_equal_the_library(kind):
    model = piece_codec.read_model() if kind == "bpe" else _unigram_model()
    codec, library = piece_codec.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    letters = "ab " if kind == "unigram" else "theandof  \n,.éß#1"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 300))) for _ in range(300)]
    for text in texts + (ODD if kind == "bpe" else ["", "ab" * 2000]):
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == library.encode(text), text[:40]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_texts_encoded_together_keep_their_ids(kind, monkeypatch):
    monkeypatch.setattr(piece_codec, "BLOCK_STRETCHES", 7)
    model = piece_codec.read_model() if kind == "bpe" else _unigram_model()
    rng = random.Random(6)
    letters = "ab " if kind == "unigram" else "theandof  \n,.éß#1🙂中"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 90))) for _ in range(100)] + (ODD if kind == "bpe" else [""])
    got = piece_codec.PieceCodec(model).encode_all(texts)
    assert [np.frombuffer(x, np.int32).tolist() for x in got] == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)


def test_new_words_are_encoded_together():
    """The number of Python calls does not follow the number of words never seen before."""
    rng = random.Random(7)
    words = list({"".join(rng.choices("eta", k=10)) for _ in range(40000)})
    codec = piece_codec.PieceCodec(piece_codec.read_model())
    codec.encode(" ".join(words[::2]))
    calls = Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        codec.encode(" ".join(words[1::2]))
    finally:
        sys.setprofile(None)
    assert calls["call"] < len(words) / 4


def test_texts_survive_encoding_and_decoding(spark):
    rows = [*documents(), *[(5000 + i, t, None, "h", 1) for i, t in enumerate(ODD)]]
    model = piece_codec.read_model()
    coded = spark.createDataFrame(rows, SCHEMA).withColumn("ids", piece_codec.encode("text", model))
    got = {r.doc_id: r.back for r in coded.select("doc_id", piece_codec.decode("ids", model).alias("back")).collect()}
    assert got == {r[0]: r[1] for r in rows}


@pytest.mark.parametrize(("separator", "part"), [(0, 1 << 20), (0, 40), (10, 64), (2570, 33), (65535, 50)])
def test_documents_may_span_blocks_and_ranges(spark, tmp_dir, separator, part):
    """Made-up token files whose ids hold line ends, byte order marks and halves of the separator."""
    rng = random.Random(1)
    ids = [separator, separator, 0, 1, 10, 13, 256, 2560, 2570, 3338, 48111, 65535]
    files = {"a": rng.choices(ids, k=700), "b": [5] * 90, "c": [separator], "d": [], "e": [10] * 33 + [separator] * 2 + [8], "f": [48111, 191, *rng.choices(ids, k=90)], "g": [0] * 40, "h": [48111, 49087, separator, 10]}
    want = []
    for path, tokens in files.items():
        with open(f"{tmp_dir}/{path}", "wb") as f:
            f.write(np.array(tokens, "<u2").tobytes() + (b"x" if path == "b" else b""))
        start = document = 0
        for i, t in enumerate(tokens):
            if t == separator:
                want.append((path, document, start, i - start, True))
                start, document = i + 1, document + 1
        if start < len(tokens):
            want.append((path, document, start, len(tokens) - start, False))
    limit = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, part)
    try:
        for size in (1, 100):
            got = token_files.count_tokens(spark, tmp_dir, separator, size=size).collect()
            assert sorted((r.path.rsplit("/", 1)[1], *r[1:]) for r in got) == sorted(want)
    finally:
        spark.conf.set(limit, before)


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 5)
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(0, 0.1, 8).round(2).tolist() for i in range(200)}
    vectors |= {i: vectors[3] for i in range(200, 210)}
    odd = [(900, None), (901, []), (902, [None] * 8), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (None, vectors[1])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = vector_search.top_k(vector_search.integer_vectors(table), F.col("id") % 10 == 0, 5).collect()
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items()}
    want = [
        (q, rank + 1, i, -score)
        for q in whole if q % 10 == 0
        for rank, (score, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])
    ]
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("number", [np.int64, np.float64])
def test_few_candidates_are_scored_in_full(number):
    class Shard(np.ndarray):
        """Counts the candidates whose rows are picked out to be scored."""

        picked = 0

        def __getitem__(self, at):
            rows = at[0] if isinstance(at, tuple) else at
            if self.ndim == 2:
                Shard.picked += len(self) if isinstance(rows, slice) else rows.size
            return np.asarray(self)[at]

    rng = np.random.default_rng(4)
    values = np.floor(rng.normal(0, 200 / np.arange(1, 17), (4000, 16))).astype(number)
    values[3000:3010] = values[2990]
    ids = rng.permutation(4000)
    for row in (0, 2990, 3999):
        Shard.picked = 0
        best, scores = vector_search.best_in_shard(values[row], ids[row], values.view(Shard), (values.max(0), values.min(0)), ids, 5)
        want = sorted((-s, i) for i, s in zip(ids, values @ values[row], strict=True) if i != ids[row])[:5]
        assert [(-s, i) for i, s in zip(best, scores, strict=True)] == want
        assert Shard.picked < 1000


def test_search_is_exact_for_large_numbers_and_repeated_ids(spark):
    # Sums beyond 2 ** 53, where neighbouring floats are two apart; id 10 comes twice, and vectors of another length don't meet.
    rows = [(0, [2**28 + 1, 1, 1]), (1, [2**28 + 1, 0, 1]), (2, [2**28 + 1, 1, 1]), (3, [2**28 + 1, 0, 0]), (10, [5, 5, 5]), (10, [2**28, 0, 0]), (20, [1, 2])]
    found = vector_search.top_k(spark.createDataFrame(rows, "id long, v array<long>"), F.col("id") % 10 == 0, 3).collect()
    want = []
    for query in {i for i, _ in rows if i % 10 == 0}:
        pairs = [(-sum(a * b for a, b in zip(q, v, strict=True)), i) for j, q in rows if j == query for i, v in rows if i != query and len(v) == len(q)]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(pairs)[:3], 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_blocks_and_shards_are_dealt_out_in_pairs(spark, capsys):
    vectors = spark.range(50).select("id", F.array("id").alias("v"))
    vector_search.top_k(vectors, F.col("id") % 10 == 0).explain()
    plan = capsys.readouterr().out
    search = plan[plan.index("MapInArrow") :]
    # Both sides of the join are dealt out by block and shard, after they were packed; nothing is shuffled in between.
    assert len(re.findall(r"Exchange hashpartitioning\(block#\d+L, part#\d+L, \d+\), REPARTITION_BY_NUM", search)) == 2
    assert search.count("Exchange hashpartitioning") == 4


def test_replies_follow_what_they_quote(spark):
    messages = [
        (1, "a", "Hello all,\nwho brings tea?"),
        (2, "b", "> Hello all,\n> who brings tea?\nI do."),
        (3, "a", ">> hello ALL,\n>> who  brings tea?\n> I do.\n\nThanks."),
        (4, "c", "Something else"),
        (5, "d", "> never written\nAn answer to nothing"),
        (6, "b", "Something else"),
        (7, "e", "> Something else\nWhat?"),
        (8, "e", None),
        (None, "e", "lost"),
    ]
    got = quoted_threads.conversations(spark.createDataFrame(messages, "message_id long, role string, text string")).collect()
    assert sorted((r.conversation_id, r.position, r.message_id, r.reply_to) for r in got) == [
        (1, 1, 1, None), (1, 2, 2, 1), (1, 3, 3, 2), (4, 1, 4, None), (5, 1, 5, None), (6, 1, 6, None), (6, 2, 7, 6), (8, 1, 8, None),
    ]
    assert {r.message_id: r.text.strip() for r in got}[3] == "Thanks."


def _replies(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts, 1)), "message_id long, text string").withColumn("role", F.lit("a"))
    return {r.message_id: (r.conversation_id, r.reply_to) for r in quoted_threads.conversations(table).collect()}


def test_equal_messages_are_told_apart_by_their_own_quotes(spark):
    # Invented messages; the two threads share their first and third text.
    texts = [
        "Hello", "Hello", "> Hello\nTea?", "> Hello\nCake?", ">> Hello\n> Tea?\nThanks", ">> Hello\n> Cake?\nThanks",
        ">>> Hello\n>> Tea?\n> Thanks\nBye", ">> Cake?\n> Thanks\nSee you",
    ]
    got = _replies(spark, texts)
    assert {k: v[1] for k, v in got.items()} == {1: None, 2: None, 3: 2, 4: 2, 5: 3, 6: 4, 7: 5, 8: 6}


def test_deeper_quotes_lead_past_an_empty_message(spark):
    # Invented messages: the second is empty but quotes, the fifth is empty and does not.
    got = _replies(spark, ["Who?", "> Who?\n", "> > Who?\nNobody?", "Where?", None, "> > Where?\nHere"])
    assert got == {1: (1, None), 2: (1, 1), 3: (1, 2), 4: (4, None), 5: (5, None), 6: (4, 4)}


def test_parts_of_messages_are_found_by_their_lines(spark):
    # Invented messages: trimmed quotes, lines of two messages, and a quote of which only the greeting is known.
    texts = [
        "Hi all\nWho has a jar?\nOr two?", "Hi all\nWho sells salt?\nAnd pepper?", "> Or two?\nI have.", "> Who sells SALT?\n> [...]\nThe shop.",
        "> Hi all\n> Who has a jar?\n> And pepper?\nBoth.", "> Hi all\n> never\n> written\nWhat?", ">> Or two?\n> I have.\nThanks", ">> Hi all\n>> Who has a jar?\n>> Or two?\n> I have. Not\n> I have.\nOh",
    ]
    assert _replies(spark, texts) == {1: (1, None), 2: (2, None), 3: (1, 1), 4: (2, 2), 5: (2, 2), 6: (6, None), 7: (1, 3), 8: (1, 3)}
