"""Group spelling variants: words of a corpus that differ by one letter.

Words lie in blocks of equal length and equal counts of letters from a few
classes.  One edit changes these counts by one at most, so a block is compared
only with its neighbours: blocks of the same length with one letter moved between
classes, and blocks one letter longer.  For two blocks, one product of their
letter-count matrices gives the squared distance of every pair.  One edit makes
it two at most; the few pairs left are compared letter by letter.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.common import stored

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
LETTERS = UPPER.lower() + "".join(map(chr, range(0xC0, 0x100)))
CLASSES = 5
BLOCK_WORDS = 2048
BLOCK_BYTES = 1 << 20


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it stands in all texts, A-Z in lower case.

    A word is a longest run of Latin letters, accented ones included.
    """
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    counts = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    lower = F.translate("word", UPPER, UPPER.lower()).alias("word")
    counts = counts.groupBy(lower).agg(F.sum("n").alias("n"))
    return counts.filter((F.col("n") >= min_count) & (F.char_length("word") >= min_letters))


def word_blocks(words: DataFrame, classes: int = CLASSES, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``words`` (``word``, ``n``) in blocks: ``cell``, the letters of each class; ``first`` word; ``codes``; ``counts``."""
    outside = [F.translate("word", LETTERS[c::classes], "") for c in range(classes)]
    cell = F.array(*[F.char_length("word") - F.char_length(x) for x in outside])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((cell, word, n) for batch in batches for cell, word, n in zip(*(batch[c].to_pylist() for c in ("cell", "word", "n"))))
        for cell, group in itertools.groupby(rows, lambda row: row[0]):
            size = max(min(block_words, BLOCK_BYTES // sum(cell)), 1)
            for block in itertools.batched(group, size):
                codes = "".join(word for _, word, _ in block).encode("latin-1")
                counts = np.array([n for _, _, n in block], np.int64).tobytes()
                columns = [pa.array([x], t) for x, t in ((cell, pa.list_(pa.int32())), (block[0][1], None), (codes, None), (counts, None))]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "first", "codes", "counts"])

    placed = words.select(cell.alias("cell"), "word", "n").orderBy("cell", "word")
    return placed.mapInArrow(cut, "cell array<int>, first string, codes binary, counts binary")


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """Counts of letters for each row; letters 32 apart share a column, which never adds to a distance."""
    rows = np.arange(len(codes))[:, None] * 32
    return np.bincount((rows + codes % 32).ravel(), minlength=32 * len(codes)).reshape(-1, 32).astype(np.float32)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (letter codes) that one edit turns into each other; ``b`` is as long as ``a`` or one longer."""
    x, y = _letter_counts(a), _letter_counts(b)
    distance = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)
    i, j = np.nonzero(distance <= 2)
    length = a.shape[1]
    step, right = max((1 << 22) // length, 1), [np.zeros(0, bool)]
    for at in range(0, len(i), step):
        p, q = a[i[at : at + step]], b[j[at : at + step]]
        if b.shape[1] == length:
            right.append((p != q).sum(1) == 1)
        else:
            head = np.logical_and.accumulate(p == q[:, :-1], 1).sum(1)
            tail = np.logical_and.accumulate((p == q[:, 1:])[:, ::-1], 1).sum(1)
            right.append(head + tail >= length)
    right = np.concatenate(right)
    return i[right], j[right]


def near_words(words: DataFrame, classes: int = CLASSES, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each two of ``words`` that are one edit apart, both ways round."""
    blocks = stored(word_blocks(words, classes, block_words), "word-blocks")
    one = np.eye(classes, dtype=int)
    moved = [one[a] - one[b] for a, b in itertools.combinations(range(classes), 2)]
    steps = F.array(*[F.array(*map(F.lit, step.tolist())) for step in [0 * one[0], *moved, *one]])
    left = blocks.select("cell", F.col("first").alias("a"), F.col("codes").alias("x"), F.col("counts").alias("m"), F.explode(steps).alias("step"))
    left = left.withColumn("cell", F.zip_with("cell", "step", lambda count, by: count + by))
    right = blocks.select("cell", F.col("first").alias("b"), F.col("codes").alias("y"), F.col("counts").alias("n"))
    pairs = left.join(right, "cell").filter("exists(step, by -> by != 0) OR a <= b")

    def spelled(codes: np.ndarray) -> list[str]:
        text, length = codes.tobytes().decode("latin-1"), codes.shape[1]
        return [text[at : at + length] for at in range(0, len(text), length)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y, m, n, same in zip(*(batch[c].to_pylist() for c in ("x", "y", "m", "n", "same"))):
                m, n = np.frombuffer(m, np.int64), np.frombuffer(n, np.int64)
                a, b = (np.frombuffer(codes, np.uint8).reshape(len(counts), -1) for codes, counts in ((x, m), (y, n)))
                i, j = one_edit_apart(a, b)
                if same:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    u, v = spelled(a[i]), spelled(b[j])
                    columns = [pa.array(u + v), pa.array(v + u), pa.array(np.concatenate([n[j], m[i]]))]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "near", "near_n"])

    pairs = pairs.select("x", "y", "m", "n", (F.col("a") == F.col("b")).alias("same"))
    return pairs.mapInArrow(compare, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its ``form`` and the forms' own forms lead to.

    Each round doubles how far a word looks ahead, so few rounds do.
    """
    ahead = stored(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        ahead = joined.select("word", "root")
        if joined.filter("next IS NOT NULL").isEmpty():
            return ahead


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``docs`` with enough letters and occurrences.

    Near words differ by one inserted, deleted or replaced letter.  ``form`` is
    the most frequent near word (of ties the first in code-point order) if it
    occurs at least ``ratio`` times as often (2 or more), else null with
    ``form_n``.  ``root`` is where the forms lead in the end, or the word itself.
    Only the column ``text`` is read; null and empty texts hold no words, and
    repeated rows count each time.
    """
    words = stored(word_counts(docs, min_letters, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    clear = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("best.near")).alias("form"),
        F.when(clear, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "variants")
    root = F.coalesce("root", "word").alias("root")
    return found.join(roots(found), "word", "left").select("word", "form", root, "n", "n_near", "form_n")
