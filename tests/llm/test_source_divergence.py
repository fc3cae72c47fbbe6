"""The comparison of sources against a plain computation over whole texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from creatorscope.llm import source_divergence
from tests.llm.texts import FOLD

SCHEMA = "lang string, source string, text string, term string, n long"


def _rows() -> list[tuple]:
    """Invented texts whose words come with and without marks, in three languages and uneven sources."""
    rng = random.Random(5)
    vocabulary = [*"abcdefgh", "Über", "naïve", "語", "x1y", "it's", "E F", "🙂", "--", "42"]
    rows = []
    for i in range(160):
        weights = [1 + (i % 4) * (k % 3) for k in range(len(vocabulary))]
        text = " ".join(rng.choice(["", "(", '"']) + w.upper() * (rng.random() < 0.2) + w * (rng.random() < 0.9) + rng.choice(["", ",", ".\n", "!\t"]) for w in rng.choices(vocabulary, weights, k=rng.randint(1, 30)))
        rows.append((["en", "de", None][i % 3], ["s", "t", "", None, "Ω"][i % 5 if i % 2 else 0], text, "t", 1))
    odd = [("en", "empty", None), ("en", "empty", ""), ("fr", "only", "one text"), ("fr", None, " \n"), ("", "s", "a" * 50_000), ("en", "s", "b a " * 40_000)]
    return rows + [(*x, "t", 1) for x in odd] + rows[:3]


def _audit(rows: list[tuple], least: int, top: int) -> list[tuple]:
    occurrences, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in [[x or "" for x in row[:3]] for row in rows]:
        terms = Counter(x.translate(FOLD) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text))
        occurrences[lang, source].update(terms)
        occurrences[lang, None].update(terms)
        documents[lang].update(terms.keys())
        groups.add((lang, source))
    out = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(name, lang=lang, kept=kept):
            counts = occurrences[lang, name]
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = shares(source), shares(None)
        others = {s: shares(s) for x, s in groups if x == lang and s != source}
        pairs = [(-sum(abs(p[t] - other[t]) for t in kept), s.encode(), s) for s, other in others.items()]
        terms = [(q[t] - p[t], t.encode(), t) for t in kept if occurrences[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "top", "held"), [(30, 50, 1 << 21), (6, 2, 40), (1, 50, 1 << 21), (1000, 50, 100)])
def test_sources_are_compared_exactly(spark, least, top, held, monkeypatch):
    rows = _rows()
    monkeypatch.setattr(source_divergence, "HELD_COUNTS", held)
    got = source_divergence.audit(spark.createDataFrame(rows, SCHEMA).repartition(4), least, top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == _audit(rows, least, top)


def test_an_empty_table_gives_an_empty_result(spark):
    assert source_divergence.audit(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_split_at_white_space():
    text = b"ab  cd\n" * 1_000_000 + b"x" * 3_000_000
    pieces = list(source_divergence._pieces(text))
    assert b"".join(pieces) == text and len(pieces) > 3
    assert Counter(w for p in pieces for w in p.split()) == Counter(text.split())
