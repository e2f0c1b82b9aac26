"""Repeated passages removed by looking up blocks of words in an index of the corpus.

The corpus is indexed in blocks of ``window`` words, one from every word on, each
under the first document that has it.  A block that also starts at an earlier
place is repeated; neighbouring repeated blocks form one passage, whose parts may
stem from several documents.

Only blocks that can repeat are indexed.  Of the short word runs within a block,
the one with the least hash is its anchor; equal blocks have equal anchors, and
neighbours mostly share one, so anchors are few.  Those met at two or more
places, or at one place that equal overlapping blocks share, are put in a bit
map, and blocks whose anchor is not in it are unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.common import id_and_bytes, stored

WINDOW = 20
MAP_BITS = 30
_ANCHOR_SHARE = 0.4
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int, base: np.uint64 = _BASES[0]) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    done, part, size = 0, words, 1  # part[i]: hash of the `size` words from i on
    while True:
        if length & size:
            total = total * _power(base, size) + part[done : done + n]
            done += size
        if done == length:
            return _mix(total)
        part = part[:-size] * _power(base, size) + part[size:]
        size *= 2


def _power(base: np.uint64, exponent: int) -> np.uint64:
    """``base`` to a power, modulo 2**64."""
    return np.uint64(pow(int(base), exponent, 1 << 64))


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of each ``width`` consecutive ones."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of each block, and the anchors of the distinct places where one stands."""
    length = max(1, int(window * _ANCHOR_SHARE))
    runs = run_hashes(hashes, length)
    if len(hashes) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    low = np.uint64(31)  # the place, to tell equal runs close to each other apart
    least = _least((runs & ~low) | (np.arange(len(runs), dtype=np.uint64) & low), window - length + 1)
    new = np.concatenate([[True], least[1:] != least[:-1]])
    found = _mix(least >> np.uint64(5))
    return found, found[new]


def _anchor_places(hashes: np.ndarray, window: int) -> np.ndarray:
    """Anchors of one text, once for each place, and once more where the text repeats one of their blocks.

    Equal blocks that overlap, as in one word said many times, can share a place.
    """
    found, places = anchors(hashes, window)
    first = np.unique(run_hashes(hashes, window), return_index=True)[1]
    return np.concatenate([places, np.unique(np.delete(found, first))]) if len(first) < len(found) else places


def _repeated_anchors(texts: DataFrame, window: int, map_bits: int) -> tuple[np.ndarray, int]:
    """Bit map of the anchors that equal blocks can have, and how far to shift an anchor to its bit.

    The map has about 16 bits for each such anchor and at most 2**``map_bits``
    in all.  With fewer bits more unique blocks are indexed, to no other effect.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_anchor_places(word_hashes(t.as_py().split()), window) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))], ["anchor"])

    places = texts.select("text").mapInArrow(run, "anchor long")
    repeated = stored(places.groupBy("anchor").count().filter("count > 1").select("anchor"), "anchors")
    bits = min(map_bits, max(20, (16 * repeated.count()).bit_length()))
    part_bits = min(bits, 19)

    def draw(rows: pa.Table) -> pa.Table:
        bit = rows["anchor"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)
        part, marks = int(bit[0]) >> part_bits, np.zeros(1 << part_bits, bool)
        marks[bit & np.uint64((1 << part_bits) - 1)] = True
        return pa.table({"part": [part], "marks": [np.packbits(marks).tobytes()]})

    part = F.shiftrightunsigned("anchor", 64 - bits + part_bits) if bits > part_bits else F.lit(0)
    parts = repeated.groupBy(part.alias("part")).applyInArrow(draw, "part long, marks binary").collect()  # the map's bytes
    drawn = np.zeros((1 << (bits - part_bits), 1 << (part_bits - 3)), np.uint8)
    for row in parts:
        drawn[row["part"]] = np.frombuffer(row["marks"], np.uint8)
    return drawn.ravel(), 64 - bits


def _indexed(found: np.ndarray, drawn: np.ndarray, shift: int) -> np.ndarray:
    bit = found >> np.uint64(shift)
    return (drawn[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & np.uint8(1) == 1


def repeated_passages(docs: DataFrame, window: int = WINDOW, map_bits: int = MAP_BITS) -> DataFrame:
    """``doc_id, n_words, n_removed, factors, kept_text`` for every document.

    Words are runs without ASCII white space, taken as they are.  A passage of
    ``window`` words or more that also starts earlier (in a smaller ``doc_id``,
    or before in the same document) is removed; ``factors`` lists its first
    word and length.  ``kept_text`` is the rest, joined by single spaces.  A
    null or empty text has no words.  Rows with the same ``doc_id`` are each
    judged by themselves and do not make each other's passages repeats.
    """
    texts = id_and_bytes(docs)
    drawn, shift = _repeated_anchors(texts, window, map_bits)
    shared = docs.sparkSession.sparkContext.broadcast(drawn)  # at most 2**map_bits bits

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, checks, owners = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                hashes = word_hashes(text.as_py().split())
                at = np.flatnonzero(_indexed(anchors(hashes, window)[0], shared.value, shift))
                if len(at):
                    block, first = np.unique(run_hashes(hashes, window)[at], return_index=True)
                    blocks.append(block)
                    checks.append(run_hashes(hashes, window, _BASES[1])[at[first]] >> np.uint64(33))
                    owners.append(np.full(len(block), doc_id, np.int64))
            if blocks:
                columns = [np.concatenate(blocks).view(np.int64), np.concatenate(checks).astype(np.int32), np.concatenate(owners)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["block", "check", "doc_id"])

    places = texts.mapInArrow(index, "block long, check int, doc_id long")
    first = places.groupBy("block", "check").agg(F.min("doc_id").alias("doc_id"))
    own = first.groupBy("doc_id").agg(F.collect_list("block").alias("own"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, first_here in zip(batch["text"], batch["own"]):
                words = text.as_py().split()
                hashes = word_hashes(words)
                repeated = _indexed(anchors(hashes, window)[0], shared.value, shift)
                at = np.flatnonzero(repeated)
                if len(at):
                    block = run_hashes(hashes, window)[at]
                    here = np.asarray(first_here.values if first_here.is_valid else [], np.int64).view(np.uint64)
                    once = np.zeros(len(at), bool)
                    once[np.unique(block, return_index=True)[1]] = True
                    repeated[at[once & np.isin(block, here)]] = False
                rows.append((len(words), *_factors(words, np.flatnonzero(repeated), window)))
            n_words, n_removed, factors, kept = zip(*rows) if rows else ([], [], [], [])
            columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            columns += [pa.array(factors, factor_type), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "factors", "kept_text"])

    factor_type = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
    schema = "doc_id long, n_words long, n_removed long, factors array<struct<start: long, length: long>>, kept_text string"
    return texts.join(own.hint("shuffle_hash"), "doc_id", "left").mapInArrow(parse, schema)


def _factors(words: list[bytes], starts: np.ndarray, window: int) -> tuple[int, list[dict[str, int]], bytes]:
    """Words removed, factors and the text kept, from the starts of repeated blocks."""
    if not len(starts):
        return 0, [], b" ".join(words)
    cut = np.flatnonzero(np.diff(starts) > window) + 1  # blocks across a boundary continue the passage
    first, last = starts[np.concatenate([[0], cut])], starts[np.concatenate([cut - 1, [len(starts) - 1]])] + window
    factors = [{"start": int(a), "length": int(b - a)} for a, b in zip(first, last)]
    edges = [0, *np.stack([first, last], axis=1).ravel().tolist(), len(words)]
    kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
    return len(words) - len(kept), factors, b" ".join(kept)
