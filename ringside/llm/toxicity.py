"""Toxic texts told by how well two compression dictionaries fit their words.

One zstandard dictionary is trained on toxic wording and one on ordinary prose.
A window of a text, one word with a fixed ending, is compressed with both; the
pair of lengths tells which dictionary knew it.  Training calibrates how much
each pair of lengths speaks for toxic text, and how the windows of a document
add up to its score.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm.common import id_and_bytes

SAMPLE_DOCS = 1_500
SAMPLE_WORDS = 50
WORDS_KEPT = 300_000
WINDOW_BYTES = 48
_ENDING = b" . ~ the end of it ~ . "
_MARKS = string.punctuation.encode()
_LENGTHS = 64


class ToxicityModel(NamedTuple):
    """Two dictionaries, the weight of each pair of lengths, and the logistic curve of the score."""

    ordinary: bytes
    toxic: bytes
    weights: bytes
    curve: tuple[float, ...]


def _windows(text: bytes) -> list[bytes]:
    words = [w.strip(_MARKS) for w in text.lower().split()]
    if len(text) > WINDOW_BYTES and max(map(len, words), default=0) > WINDOW_BYTES:
        words = [w[i : i + WINDOW_BYTES] for w in words for i in range(0, len(w), WINDOW_BYTES)]
    return words


class _Lengths:
    """Pairs of compressed lengths of windows, as one number; frequent windows are remembered."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        settings = zstandard.ZstdCompressionParameters(
            window_log=15, hash_log=11, chain_log=11, search_log=5, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        raw = [zstandard.ZstdCompressionDict(d + _ENDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in (ordinary, toxic)]
        self.compressors = [zstandard.ZstdCompressor(dict_data=d, compression_params=settings) for d in raw]
        self.known: dict[bytes, int] = {}

    def _measure(self, windows: list[bytes]) -> list[int]:
        full = [b" " + w + _ENDING for w in windows]
        ends = np.cumsum(np.fromiter(map(len, full), np.uint64, len(full)))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.uint64)
        segments = np.stack([starts, ends - starts], axis=1).tobytes()
        joined, pair = b"".join(full), 0
        for compressor in self.compressors:
            out = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(joined, segments), threads=1)
            pair = pair * _LENGTHS + np.minimum(np.fromiter(map(len, out), np.int64, len(full)), _LENGTHS - 1)
        return pair.tolist()

    def pairs(self, texts: list[list[bytes]]) -> Iterator[np.ndarray]:
        new = list({w for words in texts for w in words if w not in self.known})
        found = dict(zip(new, self._measure(new))) if new else {}
        if len(self.known) < WORDS_KEPT:
            self.known.update(found)
            found = {}
        for words in texts:
            if found:
                yield np.array([self.known[w] if w in self.known else found[w] for w in words], np.int64)
            else:
                yield np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def _settings(texts: list[np.ndarray], words: int) -> np.ndarray:
    """In how many different places, told by the word before, each word occurs; copies of a text count once."""
    pairs = [np.unique(t[1:].astype(np.int64) * words + t[:-1]) for t in texts]
    return np.bincount(np.unique(np.concatenate(pairs)) // words, minlength=words)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        trained = zstandard.train_dictionary(size, samples).as_bytes()
        return trained[trained.find(b" ", 300) :]  # without the tables in front, which short windows can't use
    except zstandard.ZstdError:  # too few samples to choose from
        return b" ".join(dict.fromkeys(w for s in samples for w in s.split()))[-size:]


def _features(values: np.ndarray) -> list[float]:
    """A constant, and the evidence for each hundred windows; a few neutral ones keep very short texts from extremes."""
    return [1.0, np.log1p(100 * np.maximum(values - 1, 0).sum() / (len(values) + 20))]


def train(texts: Iterable[bytes], toxic: list[int]) -> ToxicityModel | None:
    """Model from labelled texts; ``None`` where a class has no text.

    Toxic wording is what stands in several different places of toxic texts
    and far more rarely in ordinary ones.  Of each text only the numbers of its
    words are held, so that long ones fit too.
    """
    label = np.array(toxic, bool)
    if label.all() or not label.any():
        return None
    number: dict[bytes, int] = {}
    texts = [np.array([number.setdefault(w, len(number)) for w in _windows(t)], np.int32) for t in texts]
    words = list(number)
    sides = [[t for t, y in zip(texts, label) if y == side] for side in (False, True)]
    places, totals = [_settings(s, len(words)) for s in sides], [1 + sum(map(len, s)) for s in sides]
    least = min(10, max(2, len(sides[1]) // 20))
    ordinary = places[0] >= least
    marked = (places[1] >= least) & (places[1] / totals[1] > 5 * (places[0] + 1) / totals[0])
    own = np.array([w != b"" for w in words], bool)  # marks alone leave an empty word
    kept = [[t[(side & own)[t]] for t in s] for s, side in zip(sides, (ordinary, marked))]
    pieces = [[t[i : i + SAMPLE_WORDS].tolist() for t in s for i in range(0, len(t), SAMPLE_WORDS)] for s in kept]
    dictionaries = [_dictionary([b" ".join(words[i] for i in x) for x in s], size) for s, size in zip(pieces, (8192, 4096))]
    lengths = next(_Lengths(*dictionaries).pairs([words]))
    pairs = [lengths[t] for t in texts]
    share = np.full((2, _LENGTHS**2), 0.02)
    for p, y in zip(pairs, label):
        share[int(y)] += np.bincount(p, minlength=_LENGTHS**2) / max(len(p), 1)
    weights = np.log(share[1] / share[1].sum()) - np.log(share[0] / share[0].sum())
    x = np.array([_features(weights[p]) for p in pairs])
    curve = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a logistic fit with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (label - p) - 0.1 * curve
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(curve)), slope)
    return ToxicityModel(*dictionaries, weights.tobytes(), tuple(curve.tolist()))


@functools.lru_cache(maxsize=2)
def _lengths(ordinary: bytes, toxic: bytes) -> _Lengths:
    return _Lengths(ordinary, toxic)


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel | None:
    """Train on at most ``sample_docs`` labelled documents of each class, chosen by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null).  Training texts are
    whole, however long, as their labels are about the whole.
    """
    one = lambda y: labels.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    sample = one(0).unionAll(one(1)).select("doc_id", "toxic")
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select("doc_id", text).join(F.broadcast(sample), "doc_id").orderBy("doc_id").toPandas()  # bounded sample
    return train(map(str.encode, rows["text"]), rows["toxic"].tolist())


def _score(texts: pa.Array, model: ToxicityModel | None) -> np.ndarray:
    scores = np.zeros(len(texts))
    if model:
        weights, lengths = np.frombuffer(model.weights), _lengths(model.ordinary, model.toxic)
        for at in range(0, len(texts), 500):
            words = [_windows(t.as_py() or b"") for t in texts[at : at + 500]]
            x = np.array([_features(weights[p]) for p in lengths.pairs(words)])
            scores[at : at + len(x)] = 1 / (1 + np.exp(-np.clip(x @ np.array(model.curve), -30, 30)))
    return scores


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every whole text.

    A null or empty text has the score of a text without any sign.  Without a
    model all scores are 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_score(batch["text"], model))], ["doc_id", "score"])

    return id_and_bytes(docs).mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_score(batch["text"].cast(pa.binary()), model) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out_fold(folds: int = 5) -> Column:
    """Whether a document's label is kept from training: CRC-32 of ``doc_id`` as text, divisible by ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Labels of held-out documents are not learned from.
    """
    held_out = held_out_fold(folds)
    scored = score(docs, fit(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
