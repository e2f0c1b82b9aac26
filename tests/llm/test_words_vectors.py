"""Periodic runs, spelling variants and exact vector search against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ringside.llm.periodic_runs import find_runs, periodic_runs, without_repeats
from ringside.llm.spelling import near_words, one_edit_apart, spelling_variants
from ringside.llm.top_vectors import top_vectors


def _runs(words, least=6, periods=4):
    """All runs, by trying every period; of equal stretches the smallest period."""
    out, taken = [], set()
    for q in range(1, len(words) // periods + 1):
        i = q
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            run = (first - q, i - first + q)
            if i > first and run[1] >= max(least, periods * q) and run not in taken:
                taken.add(run)
                out.append((*run, q))
            i += i == first
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_and_cut_text_equal_a_search_over_all_periods():
    rng, total = random.Random(4), 0
    for _ in range(4000):
        words, letters = [], rng.choice([1, 2, 2, 3, 6])
        for _ in range(rng.randint(0, 5)):
            unit = [rng.randrange(letters) for _ in range(rng.randint(1, 12))]
            words += (unit * rng.randint(1, 9))[: rng.randint(1, 90)]
        runs = find_runs(words)
        assert runs == _runs(words), words
        cut = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert without_repeats(words, runs) == [w for i, w in enumerate(words) if i not in cut]
        total += len(runs)
    assert total > 2000


def test_one_word_repeated_very_often_is_one_run():
    assert find_runs(["a"] * 200_000) == [(0, 200_000, 1)]


def test_periodic_runs_of_odd_documents(make_docs):
    docs = make_docs({1: "x " + "a b " * 4 + "y", 2: None, 3: "", 4: "a a a a a", 5: " a\tb  c"})
    got = {r["doc_id"]: r for r in periodic_runs(docs.unionAll(docs.filter("doc_id = 1"))).collect()}
    assert [tuple(r) for r in got[1]["runs"]] == [(1, 8, 2)]
    assert (got[1]["kept_text"], got[1]["n_words"]) == ("x a b y", 10)
    assert all(got[i]["runs"] == [] for i in (2, 3, 4, 5))
    assert [got[i]["kept_text"] for i in (2, 3, 4, 5)] == ["", "", "a a a a a", " a b  c"]
    assert periodic_runs(docs.limit(0)).collect() == []


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: c for w, c in n.items() if c >= 3 and len(w) >= 5}
    form, out = {}, {}
    for w in n:
        near = [v for v in n if _near(w, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
        out[w] = [form[w], w, n[w], len(near), form[w] and n[form[w]]]
    for w in n:
        while form[out[w][1]]:
            out[w][1] = form[out[w][1]]
    return {w: tuple(v) for w, v in out.items()}


def _misspelled(rng, word, edits):
    for _ in range(edits):
        i, c = rng.randrange(len(word)), rng.choice("abeé×ÿ")
        word = rng.choice([word[:i] + word[i + 1 :], word[:i] + c + word[i:], word[:i] + c + word[i + 1 :]]) or c
    return word


def test_spelling_variants_equal_a_comparison_of_all_pairs(make_docs):
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcdeéà") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    pool = [_misspelled(rng, w, k % 4) for w in stems for k in range(12)]
    texts = [" ".join(rng.choice(pool[: rng.randint(1, len(pool))]) for _ in range(60)) for _ in range(300)]
    texts += [None, "", "Apple,APPLE;apple’apple Éclair éclair Éclair Éclair", "a" * 5000] + ["b" * 3000 + " " + "b" * 3001] * 3
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(make_docs(texts)).collect()}
    want = _variants(texts)
    assert got == want
    assert sum(v[0] is not None for v in want.values()) > 50 and any(v[0] != v[1] for v in want.values() if v[0])


def test_words_without_documents(make_docs):
    assert spelling_variants(make_docs([None, "few words"])).collect() == []


def test_near_words_across_small_blocks(spark):
    rng = random.Random(9)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(5, 8))) for _ in range(300)}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    got = Counter((r["word"], r["near"], r["near_n"]) for r in near_words(table, block_words=7).collect())
    assert got == Counter((a, b, len(b)) for a in words for b in words if _near(a, b))


def test_one_letter_longer():
    codes = lambda *words: np.array([list(w.encode("latin-1")) for w in words], np.uint8)
    i, j = one_edit_apart(codes("abc", "aab"), codes("abcd", "aaab", "cabc", "bcda"))
    assert sorted(zip(i.tolist(), j.tolist())) == [(0, 0), (0, 2), (1, 1)]


@pytest.mark.parametrize("size", [1, 1e9, 1e30])
def test_top_vectors_equal_a_full_comparison(spark, size):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 40))
    vectors = [(i, [float(x) * size for x in centres[i % 12] + 0.2 * rng.standard_normal(40)]) for i in range(700)]
    vectors += [(700 + i, vectors[i % 3][1]) for i in range(40)]  # ties
    odd = [(900, None), (950, [1.0, None] * 20), (951, [float("nan")] * 40), (952, [float("inf")] * 40), (1000, []), (1050, [2.0]), (1051, [3.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, score string")
    found = top_vectors(table.filter("vec_id % 50 = 0"), table.repartition(3), query_bytes=2000 if size == 1 else 1 << 20)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    codes = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors + odd[-2:]}
    cut = lambda x: max(min(x, 2**63 - 1), 1 - 2**63)
    want = {}
    for q in (i for i in codes if i % 50 == 0):
        scores = [(-cut(sum(a * b for a, b in zip(codes[q], c))), i) for i, c in codes.items() if i != q and len(c) == len(codes[q])]
        want[q] = [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert got == want
