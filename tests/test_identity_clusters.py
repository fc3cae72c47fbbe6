"""Connected components against union-find, and the creator identity clusters.

The identity graph is rebuilt here from DuckDB statements of its inputs
and labelled by a plain union-find, which is compared with the Spark job.
"""

from __future__ import annotations

import os

import pytest

from creatorscope.operators import graph
from creatorscope.plans import jobs, reference_sql
from tests.compare import diff_rows, duck


class UnionFind:
    def __init__(self):
        self.parent: dict = {}

    def add(self, x):
        self.parent.setdefault(x, x)

    def find(self, x):
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.add(a)
        self.add(b)
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _labels(pairs):
    uf = UnionFind()
    for a, b in pairs:
        uf.union(a, b)
    members: dict = {}
    for x in uf.parent:
        members.setdefault(uf.find(x), []).append(x)
    return {x: min(group) for group in members.values() for x in group}


def test_components_of_chains_stars_and_loops(spark):
    # A long path needs many label steps; a star, a self loop and repeated
    # edges in both directions cover the other shapes.
    path = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(120)]
    star = [("hub", f"s{i}") for i in range(30)]
    odd = [("solo", "solo"), ("x", "y"), ("y", "x"), ("x", "y"), ("b", "a"), ("c", "b"), ("a", "c")]
    pairs = list(reversed(path)) + star + odd
    got = graph.connected_components(spark.createDataFrame(pairs, "src string, dst string")).collect()
    want = _labels(pairs)
    assert {r.node: r.component for r in got} == want


def test_binary_order_of_labels(spark):
    # 'Z' sorts before 'a' and 'é' after 'z' in UTF-8 byte order.
    pairs = [("é", "a"), ("a", "Z"), ("zz", "é")]
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert set(got.values()) == {"Z"}


def _brute_force_clusters(data_dir: str) -> list[tuple]:
    con = duck(data_dir)
    channel_keys = reference_sql.compose("name_match_keys")
    profiles = reference_sql.compose("first_profile_match")
    channel_edges = con.execute(
        f"""
        WITH k AS ({channel_keys})
        SELECT DISTINCT v.channel_id, k.name_norm
        FROM videos v JOIN k ON k.source = 'channel' AND k.name = v.channel_title
        """
    ).fetchall()
    profile_rows = con.execute(
        f"""
        WITH p AS ({profiles}), k AS ({channel_keys})
        SELECT p.linkedin_url, k.name_norm
        FROM p LEFT JOIN (SELECT DISTINCT name, name_norm FROM k WHERE source = 'profile') k ON k.name = p.name
        WHERE p.linkedin_url IS NOT NULL
        """
    ).fetchall()
    uf = UnionFind()
    for cid, key in channel_edges:
        uf.union(("0", cid), ("2", key))
    for url, key in profile_rows:
        uf.add(("1", url))
        if key is not None:
            uf.union(("2", key), ("1", url))
    groups: dict = {}
    for node in uf.parent:
        groups.setdefault(uf.find(node), []).append(node)
    rows = []
    for members in groups.values():
        shown = [m for m in members if m[0] != "2"]
        if not shown:
            continue
        channels = sorted((m[1] for m in shown if m[0] == "0"), key=lambda s: s.encode())
        urls = sorted((m[1] for m in shown if m[0] == "1"), key=lambda s: s.encode())
        cluster = channels[0] if channels else urls[0]
        for kind, node in shown:
            rows.append(("channel" if kind == "0" else "profile", node, cluster, len(shown)))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_creator_identity_clusters_match_union_find(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = jobs.creator_identity_clusters(spark, data_dir)
    assert got.columns == ["node_type", "node", "cluster_id", "cluster_size"]
    want = _brute_force_clusters(data_dir)
    assert diff_rows(got.collect(), want) is None, diff_rows(got.collect(), want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cluster_appearances_add_up_the_clusters_channels(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    clusters = _brute_force_clusters(data_dir)
    cluster_of = {node: cid for kind, node, cid, _ in clusters if kind == "channel"}
    profiles: dict = {}
    for kind, node, cid, _ in clusters:
        if kind == "profile":
            profiles.setdefault(cid, []).append(node)
    hits = duck(data_dir).execute(
        f"""
        WITH h AS ({reference_sql.compose("ingest_video_search_log")})
        SELECT channel_id, count(video_id) FROM h WHERE channel_id IS NOT NULL GROUP BY channel_id
        """
    ).fetchall()
    totals: dict = {}
    for cid, n in hits:
        key = cluster_of.get(cid, cid)
        channels, apps = totals.get(key, (0, 0))
        totals[key] = (channels + 1, apps + n)
    order = sorted(totals, key=lambda c: (-totals[c][1], c.encode()))
    want = []
    for rank, key in enumerate(order, start=1):
        urls = sorted(profiles.get(key, []), key=lambda s: s.encode())
        want.append((key, totals[key][0], totals[key][1], len(urls), urls[0] if urls else None, rank))
    got = jobs.creator_cluster_appearances(spark, data_dir)
    assert got.columns == ["cluster_id", "channels", "appearances", "profiles", "profile_url", "rank"]
    assert diff_rows(got.collect(), want) is None, diff_rows(got.collect(), want)
