"""Groups of near-equal documents and vectors, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from shopstream.llm import embedding_dedup, simhash_dedup
from shopstream.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, prose


def smallest_reachable(n: int, linked: np.ndarray) -> list[int]:
    least = np.arange(n)
    while True:
        lower = np.minimum(least, np.where(linked, least, n).min(1, initial=n))
        if (lower == least).all():
            return least.tolist()
        least = lower


def plain_simhash(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("paired", [200, 3], ids=["pairs", "crowded blocks"])
def test_simhash_groups_match_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash_dedup, "PAIRED", paired)
    r = random.Random(4)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = prose(r, 300).split()
        for _ in range(8):
            texts.append(" ".join(words).upper() if r.random() < 0.2 else " ".join(words))
            words[r.randrange(300)] = "edited"
    prints = [plain_simhash(text) for text in texts]
    linked = np.array([[(a ^ b).bit_count() <= 2 for b in prints] for a in prints])
    found = {x.doc_id: x for x in simhash_dedup.group_near_duplicates(documents(spark, texts)).collect()}
    assert [found[n].fingerprint % 2**64 for n in range(len(texts))] == prints
    assert [found[n].component_id for n in range(len(texts))] == smallest_reachable(len(texts), linked)


@pytest.mark.parametrize("cell, block", [(8192, 4096), (40, 25)], ids=["one cell", "many cells"])
def test_vector_groups_match_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(embedding_dedup, "CELL", cell)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = [(c + rng.normal(scale=s, size=8)).tolist() for c in centres for s in (0.01, 0.1, 0.2, 0.3) for _ in range(8)]
    vectors += [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, vectors[0], [x * 1e200 for x in vectors[1]]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(4).checkpoint()
    units = np.zeros((len(vectors), 8))
    for n, vector in enumerate(vectors):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            scaled = np.array(vector) / np.abs(vector).max()
            units[n] = scaled / np.linalg.norm(scaled)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    found = {x.vec_id: x for x in embedding_dedup.group_near_vectors(table).collect()}
    roots = smallest_reachable(len(vectors), linked)
    assert [found[n].n_links for n in range(len(vectors))] == linked.sum(1).tolist()
    assert [found[n].component_id for n in range(len(vectors))] == roots
    assert all(found[n].kept == (roots[n] == n) for n in found)


def test_long_chains_hang_together(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (5000, 5000)]
    roots = {x.node: x.root for x in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 301)}, 1001: 1000}


def test_empty_tables(spark):
    assert simhash_dedup.group_near_duplicates(documents(spark, [])).count() == 0
    assert embedding_dedup.group_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
