"""Exact and near-duplicate documents and vectors against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from ringside.llm.components import connected_components
from ringside.llm.embedding_dedup import near_duplicate_vectors, near_vectors
from ringside.llm.exact_dedup import exact_duplicates
from ringside.llm.simhash import near_duplicates, near_fingerprints


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 160)] + [(200, 200), (310, 300), (300, 305)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    linked = {n for a, b in links if a != b for n in (a, b)}
    want = {n: c for n, c in _components(linked, [x for x in links if x[0] != x[1]]).items() if n != c}
    assert {r["node"]: r["component"] for r in got.collect()} == want


def test_exact_duplicates_equal_brute_force(make_docs):
    rng = random.Random(3)
    parts = ["ab", "ba", "é", " ", "\n", " ", "abab"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(300)] + [None, "", " \t", "ab" * 50, "ab " * 50, "ab" * 51]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(body.encode()).hexdigest())
        for body, g in groups.items()
        for _, i in g
    }
    got = exact_duplicates(make_docs(texts), block_bytes=4).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got} == want


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(make_docs):
    rng = random.Random(5)
    words = [f"W{i}é" for i in range(60)]
    texts = [None, "", "one", "one two", "ONE two", " "]
    for _ in range(40):
        base = rng.choices(words, k=80)
        texts.append(" ".join(base))
        for _ in range(3):
            base = [*base]
            base[rng.randrange(80)] = "changed"
            texts.append("\n".join(base))
    codes = [_simhash(t) for t in texts]
    near = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    want = _components(range(len(codes)), near)
    got = near_duplicates(make_docs(texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{codes[i]:016x}", want[i]) for i in want}


def test_crowded_subtrees_are_split_without_losing_links(spark):
    rng = random.Random(7)
    codes = {rng.getrandbits(64) for _ in range(150)}
    for code in [*codes][:30]:
        codes |= {code ^ sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(10)}
    codes = [c - (1 << 64) if c >> 63 else c for c in sorted(codes)]
    near = [(i, j) for i in range(len(codes)) for j in range(i) if ((codes[i] ^ codes[j]) & (2**64 - 1)).bit_count() <= 3]
    nodes = spark.createDataFrame([*zip(codes, range(len(codes)))], "fingerprint long, node long")
    links = [tuple(r) for r in near_fingerprints(nodes, 3, subtree_rows=4).collect()]
    assert _components(range(len(codes)), links) == _components(range(len(codes)), near)


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((300, 32))
    angle = np.arccos(0.915)  # close to the threshold, where a pair is hardest to find
    side = rng.standard_normal((200, 32))
    unit = vectors[:200] / np.linalg.norm(vectors[:200], axis=1, keepdims=True)
    side -= (side * unit).sum(1, keepdims=True) * unit
    near = np.cos(angle) * unit + np.sin(angle) * side / np.linalg.norm(side, axis=1, keepdims=True)
    crowd = vectors[299] + 0.02 * rng.standard_normal((60, 32))
    all_ = np.concatenate([vectors, near, crowd, np.repeat(vectors[:1], 5, axis=0), 2 * vectors[1:2]]).astype(np.float32)
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*all_.tolist(), *odd])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block_rows=16).collect()
    unit = all_.astype(float) / np.linalg.norm(all_.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = {r["vec_id"]: r for r in got}
    links = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (links[: len(all_)] <= linked.sum(1)).all() and not links[len(all_) :].any()
    assert links.sum() >= 0.95 * linked.sum()
    assert (links[500:560] >= 60).all() and found[0]["n_links"] >= 5
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert found[len(all_) - 1]["component_id"] == 1


@pytest.mark.parametrize("turns", [1, 2, 3])
def test_pairs_at_the_threshold_meet_with_any_number_of_rotations(spark, turns):
    rng = np.random.default_rng(12)
    a, b = rng.standard_normal((2, 400, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.901 * a + np.sqrt(1 - 0.901**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    unit = np.concatenate([a, b])
    links = np.triu(unit @ unit.T >= 0.9, 1).sum()
    rows = [(i, 1, v) for i, v in enumerate(unit.tolist())]
    found = near_vectors(spark.createDataFrame(rows, "node long, same long, embedding array<double>"), turns=turns)
    assert 2 * links >= sum(r["links"] for r in found.collect()) >= 0.99 * 2 * links


def test_empty_tables(spark, make_docs):
    assert exact_duplicates(make_docs([])).count() == 0
    assert near_duplicates(make_docs([])).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
