"""Pack tokenised documents into sequences of a fixed length by the sum-of-squares rule.

A document goes where the sum, over all residual gaps, of the squared number of
open sequences with that gap becomes smallest.  This keeps gaps of all sizes on
offer, so that later documents fill sequences exactly.
"""

from __future__ import annotations

import functools
import string
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ringside.llm.common import id_and_bytes, stored

CAPACITY = 4096
END_ID = 1
PIECES_PER_GROUP = 16_384
WORDS_KEPT = 400_000


class _ByteSigns(dict):
    """For ``str.translate``: the signs that stand for a character's UTF-8 bytes in the vocabulary."""

    def __missing__(self, code: int) -> str:
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = split[0][0]
        return self[code]


def _letters_only(word: str) -> bool:
    """Whether ``word`` is all letters, also in the normalised small form that the tokenizer splits."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class WordIds(dict):
    """Token ids, as little-endian unsigned 32-bit numbers, of words in UTF-8.

    For tokenizers that drop white space and end every word with a mark of its
    own, so a text's ids are those of its words in turn.  The first
    ``WORDS_KEPT`` words met are remembered; later ones are encoded each time.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.merges, self.signs = self.tokenizer.model, _ByteSigns()

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word.decode())
        if len(self) < WORDS_KEPT:
            self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        stem = text.rstrip(string.punctuation)
        if stem != text and _letters_only(stem):  # marks after a letter are split off together
            return self[stem.encode()] + self[text[len(stem) :].encode()]
        plain = text
        if not text.isascii():
            plain = unicodedata.normalize("NFC", text)
            plain = "-" if "Σ" in plain else plain.lower()  # its small form depends on the place
        if plain.isalpha():  # only the merges are left to do
            ids = [t.id for t in self.merges.tokenize(plain if plain.isascii() else plain.translate(self.signs))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def text_ids(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, text.lower().split()))


@functools.cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's tokens, cut where it is longer than ``capacity``.

    The ids of the whole text are followed by one end id.  A null or empty text
    is the end id alone.  ``with_ids`` adds the ids, as little-endian bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _word_ids(tokenizer), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.text_ids(text.as_py()) + end
                for k, i in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[i : i + 4 * capacity]
                    rows.append((doc_id, k, i // 4, len(piece) // 4, zlib.crc32(piece), piece)[: 5 + with_ids])
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), types)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
    kinds = ["long", "int", "long", "long", "long", "binary"]
    return id_and_bytes(docs).mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, placed in the given order."""
    count = np.zeros(capacity + 1, np.int64)
    after = 2 * count + 1  # what one more bin with this gap adds to the sum of squares
    after[0] = 0  # full bins don't count
    before = np.full(capacity + 1, -(1 << 40))  # what one bin less takes from it; none where there is no such bin
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0

    def recount(gap: int, by: int) -> None:
        if gap:
            count[gap] += by
            after[gap] = 2 * count[gap] + 1
            before[gap] = 2 * count[gap] - 1 if count[gap] else -(1 << 40)

    for i, size in enumerate(lengths.tolist()):
        gap = capacity
        if size < capacity:
            change = after[: capacity - size] - before[size:capacity]
            best = int(change.argmin())
            if change[best] <= after[capacity - size]:
                gap = best + size
        if gap == capacity:
            bins[i], opened = opened, opened + 1
        else:
            bins[i] = by_gap[gap].pop()
            recount(gap, -1)
        offsets[i] = capacity - gap
        by_gap[gap - size].append(int(bins[i]))
        recount(gap - size, 1)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = PIECES_PER_GROUP) -> DataFrame:
    """``pieces`` (at least ``doc_id``, ``piece``, ``length``) with their ``sequence_id`` and ``offset``.

    Pieces are spread by hash over groups of about ``group``, packed apart from
    each other, longest first; each group leaves only a few sequences unfilled.
    """
    pieces = stored(pieces, "pieces")
    groups = pieces.count() // group + 1
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def run(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = sum_of_squares(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    spread = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return spread.groupBy("_group").applyInPandas(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row for each piece with its place."""
    return pack(tokenized_pieces(docs, tokenizer, capacity, with_ids), capacity)
