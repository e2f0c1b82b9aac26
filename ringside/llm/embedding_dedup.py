"""Near-duplicate embeddings through rotated binary codes with correction factors.

Each unit vector is rotated at random and reduced to the signs of its
coordinates.  The inner product of one vector's signs with another rotated
vector, divided by the stored factor (the inner product of the signs with their
own vector), is an unbiased estimate of the cosine, with a known spread.  Pairs
whose upper confidence bound reaches the threshold are computed exactly.

Only vectors that share a cell are compared.  A cell is the largest coordinate,
with its sign, after each of a few more rotations; several tables of such cells
make it unlikely that a similar pair never meets.  Larger inputs join more
rotations in a cell, and get as many more tables as keep that chance the same.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ringside.llm.common import shuffle_tasks, stored
from ringside.llm.components import connected_components, local_roots

THRESHOLD = 0.9
TABLES = 16
CONFIDENCE = 4.0
BLOCK_ROWS = 1024


@functools.cache
def _rotation(dims: int, number: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng([20, dims, number]).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def cells(unit: np.ndarray, tables: int, turns: int) -> np.ndarray:
    """Cell number of each row of ``unit`` in each table; a cell joins ``turns`` rotations."""
    n, dims = unit.shape
    out = np.zeros((n, tables), np.int64)
    for k in range(tables * turns):
        turned = unit @ _rotation(dims, k + 1)
        top = np.abs(turned).argmax(1)
        out[:, k // turns] = out[:, k // turns] * 2 * dims + 2 * top + (turned[np.arange(n), top] < 0)
    return out


@functools.cache
def tables_needed(dims: int, tables: int, turns: int, threshold: float) -> int:
    """Tables with which a pair at ``threshold`` meets as surely as in ``tables`` of one rotation each.

    The chance that such a pair has the same largest coordinate after a rotation
    is measured on random pairs.
    """
    if turns == 1 or dims == 1:
        return tables
    rng, met, draws = np.random.default_rng([21, dims]), 0, 20
    for _ in range(draws):
        a, b = rng.standard_normal((2, 1000, dims))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(1, keepdims=True) * a
        b = threshold * a + np.sqrt(max(1 - threshold**2, 0)) * b / np.linalg.norm(b, axis=1, keepdims=True)
        top = np.abs(a).argmax(1)
        met += int(((np.abs(b).argmax(1) == top) & (a[np.arange(1000), top] * b[np.arange(1000), top] > 0)).sum())
    chance = min(max(met, 1) / (1000 * draws), 0.999)
    return int(np.ceil(tables * np.log1p(-chance) / np.log1p(-(chance**turns))))


def _cell_type(dims: int, turns: int) -> np.dtype:
    """Smallest type for the number of a cell."""
    return np.min_scalar_type(min((2 * dims) ** turns, 1 << 64) - 1)


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _similar(unit: np.ndarray, cell: np.ndarray, table: np.ndarray, key: np.ndarray, side: np.ndarray, crossed: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with the same ``key`` (sorted) and a cosine of ``threshold`` or more.

    A pair that shares an earlier table is left to that table.  Where
    ``crossed``, only rows of different ``side`` are compared.
    """
    n, dims = unit.shape
    turned = (unit @ _rotation(dims, 0)).astype(np.float32)
    signs = np.where(turned > 0, 1, -1).astype(np.float32) / np.float32(np.sqrt(dims))
    factor = np.einsum("ij,ij->i", signs, turned)
    spread = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / factor**2 / max(dims - 1, 1))
    i, step = np.arange(n), 0
    while len(i):
        step += 1
        i = i[i + step < n]
        i = i[key[i] == key[i + step]]
        for at in range(0, len(i), 1 << 17):
            a = i[at : at + (1 << 17)]
            b = a + step
            use = ~crossed[a] | (side[a] != side[b])
            a, b = a[use], b[use]
            estimate = np.einsum("ij,ij->i", signs[a], turned[b]) / factor[a]
            close = estimate + spread[a] >= threshold
            a, b = a[close], b[close]
            close = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            a, b = a[close], b[close]
            met = (cell[a] == cell[b]) & (np.arange(cell.shape[1]) < table[a][:, None])
            new = ~met.any(1)
            yield a[new], b[new]


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tables: int = TABLES, block_rows: int = BLOCK_ROWS, turns: int | None = None) -> DataFrame:
    """``node``, its number of ``links`` and a linked ``root``, in one or more rows for each linked vector.

    ``vectors`` has distinct ``embedding`` arrays of finite numbers, not all
    zero, with a long ``node`` and ``same``, how many rows share the vector.
    A cell of more than ``block_rows`` vectors is split in blocks, and each two
    blocks are compared in a task of their own.  A cell joins ``turns``
    rotations, by default more for larger inputs; ``tables`` is the number of
    tables for one rotation, and more rotations get more tables.
    """
    turns = turns or (1 if vectors.count() < 5_000 else 2 if vectors.count() < 50_000_000 else 3)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(pa.compute.list_value_length(batch["embedding"]))
            for dims in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == dims))
                cell = cells(_unit(rows["embedding"]), tables_needed(int(dims), tables, turns, threshold), turns)
                packed = pa.array([x.tobytes() for x in cell.astype(_cell_type(int(dims), turns))], pa.binary())
                columns = [pa.array(np.full(len(cell), dims, np.int32)), pa.array(list(cell)), packed, rows["node"], rows["same"], rows["embedding"]]
                yield pa.RecordBatch.from_arrays(columns, ["dims", "cell", "cells", "node", "same", "embedding"])

    numbers = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    schema = f"dims int, cell array<long>, cells binary, node long, same long, embedding {numbers}"
    typed = vectors.select("node", "same", F.col("embedding").cast(numbers).alias("embedding"))
    placed = stored(typed.mapInArrow(place, schema), "cells")
    tasks = max(shuffle_tasks(vectors), (placed.agg(F.sum(F.size("cell"))).first()[0] or 0) // 20_000 + 1)
    placed = placed.select("dims", "cells", "node", "same", "embedding", F.posexplode("cell").alias("table", "cell"))
    cell = ["dims", "table", "cell"]
    crowded = stored(placed.groupBy(*cell).count().filter(F.col("count") > block_rows), "crowded-cells")
    blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1)).cast("int")
    placed = placed.join(crowded, cell, "left").withColumn("blocks", blocks)
    placed = placed.withColumn("side", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
    bucket = F.struct("dims", F.pmod(F.hash(*cell, "low", "high"), F.lit(tasks))).alias("bucket")

    def compare(rows: pa.Table) -> pa.Table:
        column = {c: rows[c].to_numpy() for c in ("table", "cell", "low", "high", "side", "node", "same")}
        order = np.lexsort([column[c] for c in ("high", "low", "cell", "table")])
        column = {c: x[order] for c, x in column.items()}
        new = np.zeros(len(order), np.int64)
        for c in ("table", "cell", "low", "high"):
            new[1:] |= column[c][1:] != column[c][:-1]
        unit = _unit(rows["embedding"].combine_chunks())[order]
        cell = np.frombuffer(b"".join(rows["cells"].to_pylist()), _cell_type(unit.shape[1], turns)).reshape(len(order), -1)[order]
        node, same = column["node"], column["same"]
        links, labels = np.zeros(len(order), np.int64), np.arange(len(order))
        crossed = column["low"] != column["high"]
        for a, b in _similar(unit, cell, column["table"], new.cumsum(), column["side"], crossed, threshold):
            np.add.at(links, a, same[b])
            np.add.at(links, b, same[a])
            labels = local_roots(len(order), a, b, labels)
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked], "root": node[labels[linked]]})

    columns = ["table", "cell", "low", "high", "side", "node", "same", "cells", "embedding"]
    return placed.select(bucket, *columns).groupBy("bucket").applyInArrow(compare, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tables: int = TABLES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Links join vectors with a cosine of at least ``threshold``, in double
    precision.  ``component_id`` is the smallest ``vec_id`` reachable by links.
    Vectors that are null, zero, or hold a null or non-finite number link with
    nothing, as do vectors of different length with each other.  Equal vectors
    are compared as one and counted as many.
    """
    usable = "size(embedding) > 0 AND exists(embedding, x -> x != 0) AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    embedding = F.when(F.expr(usable), F.col("embedding")).alias("embedding")
    own = vectors.select("vec_id", embedding)
    distinct = stored(
        own.filter("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("same")),
        "vectors",
    )
    found = stored(near_vectors(distinct, threshold, tables, block_rows), "near-vectors")
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = stored(distinct.join(links, "node", "left").join(parts, "node", "left"), "vector-groups")
    component = F.coalesce("component", "node", "vec_id")
    return own.join(groups, "embedding", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("same", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
