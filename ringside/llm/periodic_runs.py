"""Stretches of a text that repeat themselves: the same few words over and over.

A run with period q is a stretch in which words q apart are equal.  Words are
read once, in order.  Each word's earlier occurrences name the lags at which the
text may repeat; a lag stays active, and its match grows, as long as every word
equals the one that many places before.  When a match ends, the run is reported
at once if it is long enough.

Only lags that can still give a run are started.  At word i these are lags up to
twice the largest power of two that divides i: a run of four periods holds two
such places at least, and looking back from one finds where the match began.  A
lag is also left out while a shorter one already spans it, since the longer one
then only repeats the shorter.  So even one word repeated a million times takes
about n log n steps.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.common import id_and_bytes

MIN_WORDS = 6
MIN_PERIODS = 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def find_runs(words: Sequence, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, by start, then period.

    A run can't be made longer with the same period, and its period is the
    smallest it has.  It has at least ``min_words`` words and ``min_periods``
    periods (4 or more).
    """
    if min_periods < 4:
        raise ValueError("runs of fewer than four periods are not found reliably")
    runs: list[tuple[int, int, int]] = []
    active: dict[int, int] = {}  # lag: first word of its match
    places: defaultdict = defaultdict(list)

    def end(lags: list[int], at: int) -> None:
        starts = set()  # a stretch that several periods fit has the smallest
        for lag in sorted(lags):
            start = active.pop(lag) - lag
            if at - start >= max(min_words, min_periods * lag) and start not in starts:
                starts.add(start)
                runs.append((start, at - start, lag))

    for i, word in enumerate(words):
        if active:
            broken = [lag for lag in active if words[i - lag] != word]
            if broken:
                end(broken, i)
        seen = places[word]
        reach = i - 2 * (i & -i)
        if seen and seen[-1] >= reach:
            spans = [(lag, i - first + 1) for lag, first in active.items() if i - first >= lag]
            k = len(seen) - 1
            while k >= 0 and seen[k] >= reach:
                lag = i - seen[k]
                spanned = max((span for short, span in spans if short < lag <= span), default=0)
                if spanned:
                    k = bisect_left(seen, i - spanned) - 1
                    continue
                k -= 1
                if lag not in active:
                    first = i
                    while first > lag and words[first - 1] == words[first - 1 - lag]:
                        first -= 1
                    active[lag] = first
                    if i - first >= lag:
                        spans.append((lag, i - first + 1))
        seen.append(i)
    end(list(active), len(words))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: Sequence, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with each run cut to its first period."""
    kept, at = [], 0
    for first, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, stop)
    return kept + list(words[at:]) if runs else list(words)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (start, length and period in words) and ``kept_text`` for each row of ``docs``.

    Words are what ASCII white space separates.  ``kept_text`` is the text with
    every run cut to its first period, its words joined by one space.  A null or
    empty text has no runs and an empty ``kept_text``.  Rows are taken one by
    one, so repeated rows give repeated results; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])), pa.binary()]
        for batch in batches:
            sizes, found, kept = [], [], []
            for text in batch["text"]:
                words = text.as_py().split()
                runs = find_runs(words, min_words, min_periods)
                sizes.append(len(words))
                found.append(runs)
                kept.append(b" ".join(without_repeats(words, runs)))
            columns = [pa.array(x, t) for x, t in zip((sizes, found, kept), types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "runs", "kept_text"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    found = id_and_bytes(docs).mapInArrow(run, f"doc_id {doc_id}, n_words long, runs {RUNS}, kept_text binary")
    return found.withColumn("kept_text", F.col("kept_text").cast("string"))
