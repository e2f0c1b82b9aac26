"""Exact top-k search by inner product over whole-number codes of vectors.

Vectors lie in columns: one array for each block of dimensions.  The scores of
all queries and candidates grow block by block.  After each block, what the
remaining dimensions can still add is at most the product of both sides'
remaining norms; candidates that can't reach a query's present k-th score any
more leave, and the rest is compacted before the next block.

Every task reads its part of the vectors once for each portion of the queries
and keeps no more than k rows for a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.common import stored

SCALE = 256
BLOCK_DIMS = 16
BLOCK_ROWS = 2048
QUERY_BYTES = 32 << 20
EXACT = float(1 << 53)  # sums of whole numbers below this are exact in double precision
LONGEST = (1 << 63) - 1
LARGEST = 1e140  # components from here on count as infinite, as their products would be


def _tails(codes: np.ndarray, block_dims: int) -> list[np.ndarray]:
    """Norm of what is left of each row of ``codes`` after each block of dimensions, rounded up."""
    ends = range(block_dims, codes.shape[1] + block_dims, block_dims)
    return [np.linalg.norm(codes[:, end:], axis=1) * (1 + 1e-9) for end in ends]


def _whole(codes: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(codes)


class Best:
    """The k best candidates so far of queries with equally many dimensions."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int, block_dims: int = BLOCK_DIMS) -> None:
        self.ids, self.codes, self.k, self.block_dims = ids, codes, k, block_dims
        self.tails = _tails(codes, block_dims)
        self.largest = np.abs(codes).max(initial=0)
        self.floor = np.full(len(ids), -np.inf)  # the k-th best score
        self.query, self.found, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, codes: np.ndarray) -> None:
        """Compare the candidates ``codes`` with every query."""
        limit = float(self.largest) * float(np.abs(codes).max(initial=0)) * codes.shape[1]
        slack = 0.0 if limit < EXACT else limit * 1e-12
        columns = [np.ascontiguousarray(codes[:, at : at + self.block_dims].T) for at in range(0, codes.shape[1], self.block_dims)]
        tails = _tails(codes, self.block_dims)
        for at in range(0, len(self.ids), 512):
            part = slice(at, at + 512)
            score = self.codes[part, : self.block_dims] @ columns[0]
            reach = score + self.tails[0][part, None] * tails[0]
            q, c = np.nonzero(reach >= self.floor[part, None] - slack)
            score, q = score[q, c], q + at
            for block, column in enumerate(columns[1:], 1):
                dims = slice(block * self.block_dims, (block + 1) * self.block_dims)
                for d, values in enumerate(column):
                    score += self.codes[q, dims.start + d] * values[c]
                alive = score + self.tails[block][q] * tails[block][c] >= self.floor[q] - slack
                q, c, score = q[alive], c[alive], score[alive]
            other = self.ids[q] != ids[c]
            q, c, score = q[other], c[other], score[other]
            if limit >= EXACT:
                exact = (_whole(self.codes[q]) * _whole(codes[c])).sum(1)
                score = np.array([max(min(x, LONGEST), -LONGEST) for x in exact], np.int64)
            self._keep(q, ids[c], score.astype(np.int64))

    def _keep(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        if not len(query):
            return
        query, found, score = (np.concatenate(x) for x in ((self.query, query), (self.found, found), (self.score, score)))
        order = np.lexsort([found, -score, query])
        query, found, score = query[order], found[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.k - 1
        self.floor[query[full]] = score[full]
        self.query, self.found, self.score = (x[rank < self.k] for x in (query, found, score))


def _coded(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and codes of the rows of ``batch`` in blocks, each of one number of dimensions."""
    lengths = np.asarray(pc.list_value_length(batch["embedding"]))
    for dims in np.unique(lengths):
        rows = batch.filter(pa.array(lengths == dims))
        vectors = np.asarray(rows["embedding"].flatten(), np.float64).reshape(-1, dims)
        yield np.asarray(rows["vec_id"]), np.floor(vectors * SCALE)


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the ``k`` best ``vectors`` for each of ``queries``.

    Both tables have ``vec_id`` and ``embedding``; other columns are not read.
    A component x counts as floor(256 x), and the score is the inner product of
    these whole numbers.  Ties go to the smaller ``vec_id``.  A query is never
    compared with rows of its own ``vec_id``; of queries that share one, the
    least vector asks.  Every other row is a candidate, repeated ones too.
    Vectors that are null or empty, or hold a null, non-finite or boundless number
    (``LARGEST``), take no part; vectors of different length are not compared.  Scores outside the
    range of a long are given as its ends.

    Each portion of the queries, of about ``query_bytes``, is sent to all tasks.
    """
    usable = f"size(embedding) > 0 AND forall(embedding, x -> abs(double(x)) < {LARGEST})"
    candidates = vectors.filter(usable).select("vec_id", "embedding")
    asked = queries.filter(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = stored(asked, "queries")
    size = asked.agg(F.sum(F.size("embedding") * 8)).first()[0] or 0
    portions = size // query_bytes + 1
    spark, found = vectors.sparkSession, None
    for portion in range(portions):
        # About query_bytes of the queries, whatever their number.
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion).toArrow().combine_chunks()
        sent = spark.sparkContext.broadcast([x for batch in rows.to_batches() for x in _coded(batch)])

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = {codes.shape[1]: Best(ids, codes, k) for ids, codes in sent.value}
            for batch in batches:
                for ids, codes in _coded(batch):
                    if codes.shape[1] in best:
                        for at in range(0, len(ids), BLOCK_ROWS):
                            best[codes.shape[1]].add(ids[at : at + BLOCK_ROWS], codes[at : at + BLOCK_ROWS])
            for b in best.values():
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (b.ids[b.query], b.found, b.score)], ["query_id", "vec_id", "score"])

        part = candidates.mapInArrow(search, "query_id long, vec_id long, score long")
        part = stored(part, "portion") if portions > 1 else part
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
