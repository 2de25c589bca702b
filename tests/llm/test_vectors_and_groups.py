"""The range join of vectors, split groups and components against plain versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pretrial_analytics.llm import groups, near_vectors
from pretrial_analytics.llm.components import connected_components


def reachable(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    lowest = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5), (300, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == reachable(links, sorted({n for link in links for n in link}))


@pytest.mark.parametrize("cell_rows", [4096, 40])
def test_vector_links_match_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(60, 8))
    vectors = np.concatenate([centres, centres + draw.normal(size=centres.shape) * 0.1, centres[:20], centres[:10] * 3]).tolist()
    rows = [(k, v, k % 3 if k < 60 else (k - 60) % 60 % 3, 1) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] + [1.0] * 7]
    rows += [(900 + k, v, 0, 1) for k, v in enumerate(odd)] + [(990, vectors[0], None, 1), (991, [1.0, 2.0], 0, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int")
    links = []
    for i, a, one, _ in rows[: len(vectors)]:
        for j, b, two, _ in rows[: len(vectors)]:
            if i < j and one == two and np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)) >= 0.98:
                links.append((i, j))
    lowest = reachable(links, [r[0] for r in rows])
    found = near_vectors.near_duplicate_vectors(frame).collect()
    assert {tuple(r) for r in found} == {(i, sum(i in link for link in links), lowest[i], lowest[i] == i) for i, *_ in rows}
    assert near_vectors.near_duplicate_vectors(frame.where("false")).count() == 0


def test_pairs_of_a_split_group_still_meet(spark):
    rows = spark.createDataFrame([(k % 2, k) for k in range(60)], "g int, v long")
    dealt = groups.split_groups(rows, ["g"], "v", chunk_rows=7).collect()
    tiles: dict[tuple, list] = {}
    for r in dealt:
        tiles.setdefault((r.g, r.chunk_a, r.chunk_b), []).append(r.v)
    met = {(a, b) for own in tiles.values() for a in own for b in own}
    assert len(tiles) > 20 and met == {(a, b) for a in range(60) for b in range(60) if a % 2 == b % 2}
