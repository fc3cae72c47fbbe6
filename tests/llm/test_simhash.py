"""Fingerprints and their groups against brute force over small documents with odd rows."""

from __future__ import annotations

import itertools

import pytest
import xxhash

from creatorscope.llm import simhash
from tests.llm.texts import FOLD, SCHEMA, documents, words


def _fingerprint(text: str | None) -> int:
    w = [x.translate(FOLD) for x in words(text)]
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _grouped(nodes: dict[int, int]) -> dict[int, int]:
    """The smallest id reachable from each, given fingerprints by id."""
    label = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.permutations(nodes, 2):
            if label[a] < label[b] and (nodes[a] ^ nodes[b]).bit_count() <= 3:
                label[b], changed = label[a], True
    return label


def test_documents_are_grouped_by_fingerprint(spark):
    rows = documents()
    prints = {i: _fingerprint(text) for i, text, *_ in rows}
    want = {i: (f"{prints[i]:016x}", c) for i, c in _grouped(prints).items()}
    got = simhash.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want
    assert len(got) == len(rows)


def test_rows_without_or_with_shared_ids(spark):
    rows = [(1, "a b c d", "", "", 0), (1, "x y z", "", "", 0), (None, "x y z", "", "", 0), (None, "alone here now", "", "", 0), (7, None, "", "", 0), (4, " ", "", "", 0)]
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    hexed = lambda text: f"{_fingerprint(text):016x}"
    zero = "0" * 16
    assert got == {(1, hexed("a b c d"), 1), (1, hexed("x y z"), 1), (None, hexed("x y z"), 1), (None, hexed("alone here now"), None), (7, zero, 4), (4, zero, 4)}
    assert simhash.similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("crowd", [1, 3, 256])
def test_no_pair_is_lost_however_crowded_the_index(spark, crowd):
    """Values around a few centres, so that entries are crowded at both levels."""
    values = {c ^ (1 << a) ^ (1 << b) for c in (0, 0x0123456789ABCDEF, 0xFFFF0000FFFF0000) for a in range(0, 64, 7) for b in range(0, 64, 5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    want = {frozenset(p) for p in itertools.combinations(signed, 2) if ((p[0] ^ p[1]) & ((1 << 64) - 1)).bit_count() <= 3}
    got = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), crowd).collect()
    assert {frozenset((r.src, r.dst)) for r in got} == want


def test_exploded_lists_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(simhash.session, "materialise", lambda df, name: df)
    plan = simhash.near_pairs(spark.range(1000).withColumnRenamed("id", "fingerprint"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
