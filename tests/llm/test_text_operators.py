"""Each operator against a brute-force version over small documents with odd rows."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creatorscope.llm import jaccard_join, language_model, mixing, quality_classifier, quality_rules, substring_dedup
from tests.llm.texts import FOLD, SCHEMA, documents, words


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("size", [5, 50])
def test_repeated_passages_are_cut(docs, rows, size):
    first = {}
    for i, text, *_ in sorted(rows):
        w = words(text)
        for j in range(len(w) - size + 1):
            first.setdefault(tuple(w[j : j + size]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, size).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w = words(text)
        covered = [False] * len(w)
        for j in range(len(w) - size + 1):
            if first[tuple(w[j : j + size])] < i:
                covered[j : j + size] = [True] * size
        assert (got[i].n_words, got[i].n_removed) == (len(w), sum(covered))
        assert words(got[i].kept_text) == [x for x, c in zip(w, covered, strict=True) if not c]
        assert sum(s.end - s.start for s in got[i].removed) == sum(covered)
        assert got[i].hashes == "h"


def test_texts_are_cut_once_when_results_are_filtered(docs, capsys):
    substring_dedup.remove_repeated_passages(docs).where("n_removed < n_words").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def _components(rows, size, least):
    sets = {}
    for i, text, *_ in rows:
        w = [x.translate(FOLD) for x in words(text)]
        sets[i] = {tuple(w[j : j + size]) for j in range(len(w) - size + 1)} if len(w) >= size else ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if label[a] < label[b] and x and y and len(x & y) >= least * len(x | y):
                    label[b], changed = label[a], True
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize(("size", "least"), [(3, Fraction(9, 10)), (5, Fraction(4, 5)), (1, Fraction(1, 2))])
@pytest.mark.parametrize("members", [4096, 2])
def test_similar_documents_are_connected(docs, rows, size, least, members, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_MEMBERS", members)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, size, least).collect()}
    assert got == _components(rows, size, least)


def test_sets_of_unlike_size_are_linked_at_a_low_threshold(spark):
    # Invented texts: in each pair the shorter lies wholly in the longer.
    text = lambda pair, n: " ".join(f"p{pair}w{i}" for i in range(n))
    rows = [(2 * pair + k, text(pair, n)) for pair, sizes in enumerate([(64, 128), (150, 300), (110, 430), (110, 450)]) for k, n in enumerate(sizes)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 1, Fraction(1, 4)).collect()}
    assert got == _components(rows, 1, Fraction(1, 4))


def test_large_groups_are_split_around_pivots(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_MEMBERS", 24)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 4)
    # Invented texts: a dense group of near copies, a chain in which only neighbours are alike, and loosely related texts.
    rng = random.Random(8)
    base = [f"b{i}" for i in range(120)]
    dense = [" ".join(f"e{k}n{i}" if i in changed else w for i, w in enumerate(base)) for k in range(90) for changed in [rng.sample(range(120), k % 9)]]
    chain = [" ".join(f"c{i}" for i in range(7 * k, 7 * k + 100)) for k in range(80)]
    loose = [" ".join([*base[:60], *(f"l{k}n{i}" for i in range(50))]) for k in range(40)]
    rows = list(enumerate([*dense, *chain, *loose]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 1, Fraction(6, 7)).collect()}
    want = _components(rows, 1, Fraction(6, 7))
    assert got == want and len({c for _, c in want.values()}) > 40


@pytest.mark.parametrize("members", [4096, 2])
def test_similar_documents_with_null_and_shared_ids(spark, members, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_MEMBERS", members)
    # Invented texts: eight groups of four near copies; one of each has no id, and one shares its id with a lone text.
    text = lambda g, k: " ".join(f"g{g}w{i}" for i in range(200)) + f" end{k}"
    rows = [(None if k == g % 4 else 10 * g + k, text(g, k)) for g in range(8) for k in range(4)]
    rows += [(10 * g + (g + 1) % 4, f"alone {g} " + " ".join(f"z{g}y{i}" for i in range(50))) for g in range(8)]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    least = {g: min(10 * g + k for k in range(4) if k != g % 4) for g in range(8)}
    want = [(i, 197, None if i is None else least[i // 10]) for i, _ in rows[:32]] + [(i, 48, i) for i, _ in rows[32:]]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_rules_measure_and_policies_judge(docs, rows):
    got = {r.doc_id: r for r in quality_rules.ledger(docs).withColumn("basic", quality_rules.passes("basic")).collect()}
    for i, text, *_ in rows:
        w = words(text)
        windows = [tuple(w[j : j + 3]) for j in range(len(w) - 2)]
        counts = Counter(windows)
        repeated = {k for j, x in enumerate(windows) if counts[x] > 1 for k in (j, j + 1, j + 2)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert got[i].basic == (len(w) >= 50 and 100 * len(repeated) <= 50 * len(w))


def test_every_measurement_of_odd_texts(spark):
    # Invented texts; two rows share an id and one has none. The added columns have names of parts that the ledger makes itself.
    texts = [None, "", " \n\t ", "a", "a a", "a a a a", "a b a b a b", "x y z x y z", "#1 *b* $$ ÜBER Ab!! 🙂 🙂", " one\n\n one\n one\none \none \n \t\n", "p q r s p q r t p q", "a\u00a0a a\x0ba"]
    rows = [(None if i == 3 else i // 2, t, i, "w", "l") for i, t in enumerate(texts)]
    got = {r.place: r for r in quality_rules.ledger(spark.createDataFrame(rows, "doc_id long, text string, place int, words string, _____words string")).collect()}
    assert len(got) == len(rows)
    for doc_id, text, place, *kept in rows:
        t, w = text or "", words(text)
        windows = [tuple(w[j : j + 3]) for j in range(len(w) - 2)]
        lines = [x for x in t.split("\n") if words(x)]
        want = {
            "n_words": len(w),
            "n_stutters": sum(a == b for a, b in itertools.pairwise(w)),
            "word_chars": sum(map(len, w)),
            "n_symbols": sum(c in "#*$%&|<>" for c in t),
            "n_capitals": sum(c.isupper() for c in t),
            "n_marks": t.count("!"),
            "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({k for j, x in enumerate(windows) if windows.count(x) > 1 for k in (j, j + 1, j + 2)}),
        }
        row = got[place].asDict()
        assert {k: row[k] for k in want} == want, text
        assert [row["doc_id"], row["text"], row["words"], row["_____words"]] == [doc_id, text, *kept]


def test_texts_are_split_into_words_once(docs, capsys):
    quality_rules.ledger(docs).explain()
    plan = capsys.readouterr().out
    splits = [f"regexp_extract_all(coalesce(text, ), {quality_rules.WORD}", f"split(coalesce(text, ), {quality_rules.SPACES}"]
    assert sum(re.sub(r"#\d+", "", plan).count(x) for x in splits) == 1


def test_ablation_counts_documents_failing_one_rule_only(spark):
    bits = [0, 1, 1, 2, 3]
    got = {r.rule: (r.failing, r.kept_without) for r in quality_rules.ablations(spark.createDataFrame([(b,) for b in bits], "failed long"), "basic").collect()}
    assert got == {"few_words": (3, 2), "repeated_words": (2, 1)}


def test_sources_are_mixed_to_their_targets(spark):
    texts = [(i, "word " * (1 + i % 7), "abcd"[min(3, i % 12 // 3)] if i % 5 else None) for i in range(6000)]
    mixed = mixing.mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string"))
    got = mixed.groupBy("source").agg(F.sum("size"), F.max("source_size"), F.max("target"), F.sum(F.col("size") * F.col("copies")), F.max("copies")).collect()
    assert sum(r[3] for r in got) == pytest.approx(1.5 * sum(r[1] for r in got))
    for source, size, source_size, target, taken, copies in got:
        assert size == source_size and target <= 2 * size and copies <= 2
        assert taken == pytest.approx(target, rel=0.05), source
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(mixed.repartition(7).select("doc_id", "copies").collect())


def test_unrelated_documents_with_a_common_passage_do_not_meet():
    rng = np.random.default_rng(5)
    common = " ".join(f"c{i}" for i in range(12))
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 10**6, 76)) + " " + common for _ in range(1000)]
    batch = pa.record_batch([pa.array(texts), pa.array(range(1000)), pa.array(range(1000))], ["text", "doc", "text_hash"])
    sent = pa.concat_tables([pa.Table.from_batches([x]) for x in jaccard_join._to_regions(5, Fraction(4, 5), 1)(iter([batch]))], promote_options="permissive")
    assert jaccard_join._meet(sent)["src"].null_count == len(jaccard_join._meet(sent)) == len(texts)


def test_links_become_stars_around_the_least_node():
    links = np.array([[5, 9], [9, 2], [7, 8], [2, 4], [6, 5]])
    assert jaccard_join.star_links(10, links).tolist() == [[2, 4], [2, 5], [2, 6], [7, 8], [2, 9]]


def test_language_model_counts_and_beats_single_words(docs, rows):
    held = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    got = {r.doc_id: r for r in language_model.score_documents(docs, held).collect()}
    tokens = {i: [x.translate(FOLD) for x in words(text)] + [None] for i, text, *_ in rows}
    train = [i for i in tokens if zlib.crc32(str(i).encode()) % 10]
    counts = Counter(x for i in train for x in tokens[i])
    even = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, t in tokens.items():
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[x] + 0.1) / even) for x in t))
        assert (got[i].n_tokens, got[i].n_known, got[i].held_out) == (len(t), sum(counts[x] > 0 for x in t), i not in train)
    assert sum(got[i].score for i in train) > sum(got[i].base_score for i in train)


def test_forward_recursion_sums_over_all_state_paths():
    model = language_model.first_model(np.ones(language_model.CLASSES), np.ones(language_model.CLASSES), 1)
    classes = np.array([3, 7, 3, 9], np.int32)
    total = sum(
        model.start[p[0]] * np.prod([model.moves[a, b] for a, b in zip(p, p[1:], strict=False)]) * np.prod([model.emits[s, c] for s, c in zip(p, classes, strict=True)])
        for p in itertools.product(range(language_model.STATES), repeat=4)
    )
    assert language_model.log10_likelihoods(model, classes, np.array([0, 4]))[0] == pytest.approx(math.log10(total))


def test_expected_counts_equal_plain_recursions_over_whole_documents():
    rng = np.random.default_rng(3)
    model = language_model.first_model(rng.integers(1, 9, language_model.CLASSES), np.ones(language_model.CLASSES), 5)
    model.start[:] = rng.dirichlet(np.ones(language_model.STATES))
    lengths = np.array([1, 2, 63, 64, 65, 128, 300, 1, 700])
    classes = rng.integers(0, 40, lengths.sum()).astype(np.int32)
    start, moves, emits, total = np.zeros(language_model.STATES), np.zeros_like(model.moves), np.zeros((language_model.CLASSES + 1, language_model.STATES)), 0.0
    for doc in np.split(classes, np.cumsum(lengths)[:-1]):
        forward, backward = [model.start * model.emits[:, doc[0]]], [np.ones(language_model.STATES)]
        for c in doc[1:]:
            total += np.log(forward[-1].sum())
            forward.append(forward[-1] / forward[-1].sum() @ model.moves * model.emits[:, c])
        total += np.log(forward[-1].sum())
        for c in doc[:0:-1]:
            backward.insert(0, model.moves @ (model.emits[:, c] * backward[0]) / (model.emits[:, c] * backward[0]).sum())
        for t, c in enumerate(doc):
            there = forward[t] * backward[t]
            emits[c] += there / there.sum()
            if t:
                step = forward[t - 1][:, None] * model.moves * (model.emits[:, c] * backward[t])
                moves += step / step.sum()
        start += forward[0] * backward[0] / (forward[0] * backward[0]).sum()
    found = language_model.expected_counts(model, language_model.Stretches.of(classes, lengths))
    for got, want in zip(found, (start, moves, emits, total), strict=True):
        assert got == pytest.approx(want, rel=1e-3, abs=1e-3)


def test_training_takes_long_runs_of_rare_word_classes():
    tokens = np.zeros(language_model.CLASSES)
    tokens[0] = 1e8
    model = language_model.first_model(tokens, (tokens > 0).astype(float), 5)
    lengths = np.array([40, 200])
    found = language_model.expected_counts(model, language_model.Stretches.of(np.arange(1, 241, dtype=np.int32), lengths))
    assert all(np.isfinite(x).all() for x in found)
    assert found[2].sum() == pytest.approx(lengths.sum(), rel=1e-3)


def test_unseen_words_are_as_likely_as_by_single_words(spark):
    # Made-up words; none of those held out ends like one in training.
    rows = [(i, "the cat sat on the mat and ran " * 40, False) for i in range(50)] + [(50, "blorp quizzy vexum jykod " * 20, True)]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), F.col("held"))
    unseen = scored.where("held_out").first()
    assert unseen.n_known == 1
    assert unseen.score > unseen.base_score - 0.2 * unseen.n_tokens


def test_classifier_agrees_with_labels_it_never_saw(spark, data_root):
    folder = f"{data_root}/sf0.01"
    judged = quality_classifier.classify(spark.read.parquet(f"{folder}/documents.parquet"))
    rows = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("good", "quality").collect()
    assert sum(r.good == bool(r.quality) for r in rows) >= 0.97 * len(rows)


def test_accuracies_of_simulated_labellers_are_recovered():
    rng = np.random.default_rng(1)
    good = rng.random(50_000) < 0.7
    on_good, on_bad = [0.95, 0.9, 0.85, 0.97, 0.8], [0.9, 0.7, 0.8, 0.6, 0.85]
    right = rng.random((len(good), 5)) < np.where(good[:, None], on_good, on_bad)
    votes = np.where(right == good[:, None], 1, -1) * (rng.random(right.shape) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found = quality_classifier.judge_labellers(patterns, counts.astype(float))
    assert found.on_good == pytest.approx(on_good, abs=0.02) and found.on_bad == pytest.approx(on_bad, abs=0.02)


def test_the_sample_is_bounded_when_rows_have_no_ids(spark, monkeypatch):
    # Invented rows without ids, most of them equal.
    rows = spark.range(20_000).select(F.lit(None).cast("long").alias("doc_id"), F.when(F.col("id") % 3 > 0, "the same text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    sizes = []
    unpacked = quality_classifier.packing.unpacked
    monkeypatch.setattr(quality_classifier.packing, "unpacked", lambda column, kind: sizes.append(len(column)) or unpacked(column, kind))
    assert quality_classifier.classify(rows).count() == 20_000
    quality_classifier.fit(rows, sample=200)
    assert len(sizes) == 2 and 0 < sizes[1] < 400


def test_classifier_judges_odd_rows(docs, rows):
    assert quality_classifier.classify(docs).where(F.col("good").isNotNull()).count() == len(rows)


def test_empty_tables_give_empty_results(nothing):
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0
    assert jaccard_join.similar_documents(nothing).count() == 0
    assert quality_rules.ledger(nothing).count() == 0
    assert mixing.mix_sources(nothing).count() == 0
    assert language_model.score_documents(nothing, F.lit(False)).count() == 0
    assert quality_classifier.classify(nothing).count() == 0
