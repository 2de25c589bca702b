"""Clustering, address filter and hash tree against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pretrial_analytics.llm import centroids, merkle, url_filter
from pretrial_analytics.llm.url_filter import SiteRule


def plain_clusters(rows: list[tuple], k: int, rounds: int, dimensions: int) -> tuple[dict, list]:
    """Lloyd's algorithm in Python's own whole numbers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in order[:k]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        own = [[v for _, v in kept if nearest(v)[1] == n] for n in range(len(centres))]
        centres = [[sum(x) // len(vs) for x in zip(*vs, strict=True)] if vs else c for vs, c in zip(own, centres, strict=True)]
    return {i: nearest(v)[::-1] for i, v in kept}, centres


@pytest.mark.parametrize("width", [3, 8])
def test_clusters_equal_plain_ones(spark, monkeypatch, width):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 16)
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(150, 8)) + draw.integers(0, 4, (150, 1))).round(3).tolist()
    vectors += vectors[:20] + [None, [], [1.0] * 7, [1.0, None] * 4, [math.nan] * 8, [math.inf] + [0.0] * 7]
    rows = [(k, v, "x") for k, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = centroids.cluster_vectors(frame, k=7, rounds=3, dimensions=8, shard_width=width)
    members, centres = plain_clusters(rows, 7, 3, 8)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.members.collect()} == members
    assert found.centroids.tolist() == centres
    assert found.inertia.tolist() == [sum(d for n, d in members.values() if n == k) for k in range(7)]


def test_few_and_huge_vectors(spark):
    frame = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.5]), (2, [-1e300, 0.5]), (None, [1.0, 1.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(frame, dimensions=2)
    assert len(found.centroids) == 3 and sorted(r.vec_id for r in found.members.collect()) == [1, 2, 2]
    assert found.inertia.tolist() == [0, 0, 0]
    assert centroids.cluster_vectors(frame.where("false"), dimensions=2).members.count() == 0


# Made-up addresses; the comments say what decides.
ADDRESSES = [
    ("https://A.b.NET/en/x?casino", "a.b.net", "/en/x", "net/", "block"),  # the general rule
    ("http://example.net/en/1#top", "example.net", "/en/1", "example.net/en/", "allow"),  # the longer rule wins
    ("http://www.example.net/enough", "www.example.net", "/enough", "net/", "block"),
    ("http://botnet/", "botnet", "/", None, "allow"),  # no subdomain of net
    ("http://a.net", "a.net", "", None, "allow"),  # its path does not start with /
    ("http://win-casino.com/", "win-casino.com", "/", None, "block"),  # a strict term
    ("http://casinova.com/porno1", "casinova.com", "/porno1", None, "allow"),  # parts of longer words
    ("http://free.com/free/free", "free.com", "/free/free", None, "allow"),  # one soft term, often
    ("http://free.com/Pills_now", "free.com", "/Pills_now", None, "block"),  # two soft terms
    ("http://a.com/?porn", "a.com", "/", None, "allow"),  # what is asked for does not count
    ("ftp://u://v/é", "u:", "//v/é", None, "allow"),
    ("casino.com/porn", "", "", None, "allow"),  # no ://
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("http://b.com/" + "a" * 100_000 + "/porn", "b.com", "/" + "a" * 100_000 + "/porn", None, "block"),
]


def test_addresses_are_judged(spark):
    rules = [SiteRule("block", "net"), SiteRule("allow", "example.net", "/en/")]
    rows = [(k, url, "rule") for k, (url, *_) in enumerate(ADDRESSES)] * 2
    pages = spark.createDataFrame(rows, "page_id int, url string, host string")
    found = url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [(k, *row[1:]) for k, row in enumerate(ADDRESSES) for _ in range(2)]
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0
    assert url_filter.judge_urls(pages, strict=[], soft=[]).where("verdict = 'block'").count() == 0


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of hashes, and per node its siblings before and after, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for way, k in zip(ways, at, strict=True):
            way.append(("".join(runs[k // 8][: k % 8]), "".join(runs[k // 8][k % 8 + 1 :])))
        nodes, at = [sha("".join(run)) for run in runs], [k // 8 for k in at]
    return nodes[0], ways


@pytest.mark.parametrize("block", [8, 4096])
def test_tree_equals_a_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    sizes = {None: 1, "de": 9, "en": 700, "fr": 8, "x1": 64, "x2": 65, "x3": 2, "x4": 3, "é": 5, "": 2}
    rows = [(n * 1000 + k * 3 % size, lang, "é" * (k % 5), "r") for n, (lang, size) in enumerate(sizes.items()) for k in range(size)]
    rows += [(None, "fr", None, None), (5000, "x2", "", "r"), (5000, "x2", "", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").repartition(7)
    values = [F.col(c) for c in ("doc_id", "lang", "text")]
    found = merkle.merkle_proofs(docs.withColumn("leaf", merkle.digest_of_values(*values)))
    found = found.withColumns({"folded": merkle.folded_root(F.col("leaf"), F.col("siblings")), "proof": merkle.proof_digest(F.col("siblings"))})

    def leaf(row: tuple) -> str:
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    trees = {}
    for lang in sorted(sizes, key=lambda x: b"" if x is None else b"=" + x.encode()):
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0], leaf(r)))
        trees[lang] = own, *plain_tree([leaf(r) for r in own])
    root, upper = plain_tree([subroot for _, subroot, _ in trees.values()])
    expected = []
    for (own, subroot, ways), above in zip(trees.values(), upper, strict=True):
        expected += [(r[0], leaf(r), subroot, root, sha("".join(a + b for a, b in way + above)), root) for r, way in zip(own, ways, strict=True)]
    got = [tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", "proof", "folded").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_tree_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, "h")], "doc_id long, lang string, leaf string")
    assert [tuple(r) for r in merkle.merkle_proofs(one).collect()] == [(1, None, "h", "h", "h", [])]
    assert merkle.merkle_proofs(one.where("false")).count() == 0
