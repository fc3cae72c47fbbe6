"""The measures of a creator's evidence against plain computations in Python.

They run on the small folder with nulls and repeated rows, and on made-up rows
where a case needs them.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from creatorscope.functions.text import name_norm
from creatorscope.operators import asof, growth, matching, search
from creatorscope.plans import jobs
from creatorscope.sources.tables import Tables

DAY = dt.datetime(2025, 3, 1)


def _words(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def hits(spark, folder):
    return jobs.ingest_video_search_log(spark, folder).cache()


def test_spellings_equal_a_comparison_of_all_pairs(spark, folder):
    authors = {r.author: r.appearances for r in jobs.discover_authors(spark, folder).collect() if r.author not in ("Unknown", "")}
    names = {r[0] for r in Tables(spark, folder).videos.select(name_norm("channel_title")).distinct().collect()}
    want = set()
    for a, n in authors.items():
        for b in names:
            x, y = "".join(_words(a)), "".join(_words(b))
            if x and y and abs(len(x) - len(y)) <= 2 and (d := _edits(x, y)) <= 2 and 5 * d <= max(len(x), len(y)):
                want.add((a, b, d, n))
    got = [tuple(r) for r in jobs.fuzzy_creator_match(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want) and want


def test_no_near_spelling_is_lost(spark):
    """Invented keys of all lengths, each with up to two random edits."""
    rng = np.random.default_rng(4)
    letters = list("abcdeé")
    keys = {"".join(rng.choice(letters, n)) for n in [*range(1, 30), *range(6, 13), 60, 61, 200]}
    for key in list(keys):
        for _ in range(6):
            changed = list(key)
            for _ in range(rng.integers(1, 3)):
                at = int(rng.integers(0, len(changed) + 1))
                changed[at : at + int(rng.integers(0, 2))] = rng.choice(letters, int(rng.integers(0, 2))).tolist()
            keys.add("".join(changed))
    frame = spark.createDataFrame([(k,) for k in keys], "key string")
    want = {(a, b, d) for a in keys for b in keys if a and b and abs(len(a) - len(b)) < 3 and (d := _edits(a, b)) <= 2 and 5 * d <= max(len(a), len(b))}
    assert {tuple(r) for r in matching.near_spellings(frame, frame).collect()} == want


def test_profile_evidence_of_made_up_links(spark):
    at = "https://www.prolink.example/in/"
    results = [("profile", "Mira Stone", at + "mira-stone-12", "Mira  STONE | Food"), ("profile", "Mira Stone", at + "mira-stone-12", "Other"), ("profile", "Mira Stone", at + "jo?x=1", "Jo and Mira"),
               ("profile", "!!", at + "jo", "!!"), ("profile", None, at + "jo", "x"), ("posts", "Jo", at + "jo", "Jo"), ("profile", "Jo", "https://www.prolink.example/company/jo", "Jo")]
    pages = [(at + "jo/de", "All about Mira Stone"), (at + "jo", None), ("https://x.example/", "Mira Stone")]
    found = matching.profile_evidence(spark.createDataFrame(results, "kind string, name string, url string, title string"), spark.createDataFrame(pages, "url string, title string"))
    assert {tuple(r) for r in found.collect()} == {("Mira Stone", at + "mira-stone-12", 1, 1, None), ("Mira Stone", at + "jo?x=1", 0, 0, 1), ("!!", at + "jo", 0, 0, 0)}


def test_owner_probabilities_recover_a_known_mixture():
    """Expected counts of a mixture with known rates give back its posterior, also where a match is unknown."""
    share, owner, other = 0.3, np.array([0.9, 0.8, 0.7]), np.array([0.2, 0.1, 0.3])
    patterns, counts, want = [], [], []
    for bits in np.ndindex(2, 2, 3):
        x = np.array([*bits[:2], np.nan if bits[2] == 2 else bits[2]], float)
        chance = [s * np.prod(np.where(np.isnan(x), 1, np.where(x == 1, r, 1 - r))) for s, r in ((share, owner), (1 - share, other))]
        patterns.append(x)
        counts.append(1e5 * sum(chance) * (0.4 if bits[2] == 2 else 0.6))
        want.append(chance[0] / sum(chance))
    assert matching.owner_probabilities(np.array(patterns), np.array(counts)) == pytest.approx(want, abs=0.01)


def test_owners_are_judged_alike_for_equal_evidence(spark, folder):
    rows = jobs.profile_owner_check(spark, folder).collect()
    groups = defaultdict(set)
    for r in rows:
        groups[r.title_match, r.slug_match, r.page_match].add(r.owner_probability)
    assert rows and all(len(v) == 1 and 0 <= min(v) <= 1 for v in groups.values())


def test_weighted_search_equals_scoring_every_page(spark, folder):
    t = Tables(spark, folder)
    latest = {}
    for r in t.web_pages.collect():
        latest[r.url] = max(latest.get(r.url, (r.crawled_at, r.page_id, r)), (r.crawled_at, r.page_id, r), key=lambda x: x[:2])
    pages = [(r.page_id, r.url, Counter(_words(f"{r.title or ''} {r.snippet or ''}"))) for *_, r in latest.values()]
    mean = sum(sum(c.values()) for *_, c in pages) / len(pages)
    held = Counter(w for *_, c in pages for w in c)
    want = set()
    for q in t.topic_queries.collect():
        words = {w for text in [*q.phrases, *(q.terms or [])] for w in _words(text)}
        scored = []
        for page, url, c in pages:
            if not words & c.keys() or (q.site and q.site not in url):
                continue
            parts = [math.log(1 + (len(pages) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in words & c.keys()]
            scored.append((-round(sum(parts), 6), page, url))
        want |= {(q.query_idx, i, page, url, -score) for i, (score, page, url) in enumerate(sorted(scored)[:10])}
    got = {tuple(r) for r in search.weighted_page_search(t.web_pages, t.topic_queries).collect()}
    assert {x[:4] for x in got} == {x[:4] for x in want}
    assert sorted(x[4] for x in got) == pytest.approx(sorted(x[4] for x in want), abs=2e-6)


def test_statistics_are_those_known_at_the_hit(spark, folder, hits):
    t = Tables(spark, folder)
    channels, videos = defaultdict(set), defaultdict(set)
    for r in jobs.channel_stat_history(spark, folder).collect():
        channels[r.channel_id].add((r.requested_at, r.request_id, r.subscriber_count, r.video_count))
    for r in t.video_stats.collect():
        counts = [-1 if x is None else x for x in (r.view_count, r.like_count, r.comment_count)]
        videos[r.video_id].add((r.captured_at, *counts))
    want = []
    for h in hits.collect():
        c = max((x for x in channels[h.channel_id] if x[0] <= h.requested_at), default=(None,) * 4) if h.channel_id else (None,) * 4
        v = max((x for x in videos[h.video_id] if x[0] <= h.requested_at), default=(None, None))
        want.append((h.request_id, h.position, h.requested_at, h.channel_id, h.video_id, c[2], c[3], c[0], None if v[1] == -1 else v[1], v[0]))
    got = [tuple(r) for r in jobs.hit_time_statistics(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("seconds", [1, 3600, 86_400, 10**9])
def test_what_is_known_is_carried_over_slices(spark, seconds):
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    left = [("a", at(h), h) for h in (-1, 0, 5, 5, 30, 400)] + [(None, at(5), 9), ("b", at(5), 1), ("a", None, 7)]
    right = [("a", at(0), 1), ("a", at(5), 2), ("a", at(5), None), ("a", at(29), 3), ("a", at(29), 3), (None, at(0), 5), ("a", None, 8)]
    found = asof.as_of_join(spark.createDataFrame(left, "k string, t timestamp, n long"), spark.createDataFrame(right, "k string, seen timestamp, v long"), "k", "t", "seen", ["v"], "known", seconds)
    want = [("a", -1, None), ("a", 0, 1), ("a", 5, 2), ("a", 5, 2), ("a", 30, 3), ("a", 400, 3), (None, 9, None), ("b", 1, None), ("a", 7, None)]
    assert sorted(((r.k, r.n, r.known and r.known.v) for r in found.collect()), key=str) == sorted(want, key=str)


def test_growth_breaks_of_a_made_up_video(spark):
    """Twenty days at 10 views a day, then 20 at 100; with repeats, a correction, gaps and a second reading."""
    rows, views = [], 0
    for day in range(41):
        views += (10 if day <= 20 else 100) + day % 2
        if day != 7:
            rows.append(("v", DAY + dt.timedelta(days=day, hours=9), views))
    rows += [("v", DAY + dt.timedelta(days=3, hours=2), 5), ("v", DAY + dt.timedelta(days=3, hours=12), None), rows[4], ("short", DAY, 1), ("short", DAY + dt.timedelta(days=1), 2)]
    found = growth.view_growth_breaks(spark.createDataFrame(rows, "video_id string, read_at timestamp, view_count long").repartition(3)).collect()
    assert [(r.video_id, r.break_date) for r in found] == [("v", (DAY + dt.timedelta(days=21)).date())]
    assert found[0].gain_before == pytest.approx(10.5, abs=0.2) and found[0].gain_after == pytest.approx(100.5, abs=0.2)


def test_daily_gains_of_odd_readings(spark):
    """Made-up readings: days apart and before 1970, ties, repeats, a video without an id, and readings without a time or count."""
    at = lambda days, hour: dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(days=days, hours=hour)
    rows = [("a", at(-2, 23), 10), ("a", at(-1, 0), 30), ("a", at(0, 0), 31), ("a", at(0, 12), 40), ("a", at(0, 12), 50), ("a", at(0, 23), None), ("a", at(3, 1), 20), ("a", at(5, 1), 80)]
    rows += [rows[1], (None, at(9, 1), 1), (None, at(10, 1), 3), ("b", None, 4), ("b", None, 7), ("b", at(0, 12), 9), ("b", at(1, 12), 12), ("c", at(1, 1), 1), ("d", at(1, 1), None)]
    found = growth.daily_gains(spark.createDataFrame(rows, "video_id string, read_at timestamp, view_count long").repartition(3)).collect()
    day = lambda n: dt.date(1970, 1, 1) + dt.timedelta(days=n)
    assert {r.video_id: [tuple(g) for g in r.gains] for r in found} == {
        "a": [(day(-1), 20.0), (day(0), 20.0), (day(3), 0.0), (day(5), 30.0)], None: [(day(10), 2.0)], "b": [(day(0), 0.0), (day(1), 3.0)], "c": [],
    }
    assert len(found) == 4


def test_daily_gains_take_one_shuffle(spark, capsys):
    growth.daily_gains(spark.createDataFrame([], "video_id string, read_at timestamp, view_count long")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    # Readings of the same day are reduced before they travel.
    assert "partial_max" in plan.split("Exchange")[1]


def test_best_split_equals_trying_all():
    rng = np.random.default_rng(2)
    for _ in range(60):
        values = rng.integers(0, 4, rng.integers(6, 13)).astype(float)
        n, price = len(values), np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))
        options = []
        for chosen in range(1 << (n - 1)):
            cuts = [0, *(i + 1 for i in range(n - 1) if chosen >> i & 1), n]
            if min(np.diff(cuts)) >= 3:
                spread = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(cuts, cuts[1:], strict=False))
                options.append((round(spread + price * (len(cuts) - 2), 9), len(cuts), cuts[1:-1]))
        assert growth.run_starts(values, 3, 1.0) == min(options)[2]


def test_more_keys_are_looked_up_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(matching, "TASK_KEYS", 10)
    keys = spark.range(1000).select(F.concat(F.lit("name"), F.col("id")).alias("key"))
    plan = matching.near_spellings(keys, keys)._jdf.queryExecution().executedPlan().toString()
    assert ", 200), REPARTITION_BY_NUM" in plan
