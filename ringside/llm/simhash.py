"""Near-duplicates by SimHash, found with a binary-trie self-join.

Fingerprints of 64 bits link when at most ``max_bits`` differ.  The join walks
pairs of trie nodes from the top, adds up the bits in which the two paths
differ, and leaves a pair as soon as that exceeds the budget.

To spread the walk over a cluster, the trie is cut into subtrees below a fixed
prefix.  Of four parts of a fingerprint, two that differ in three bits share at
least one; four copies, each with another part rotated to the front, therefore
bring every linked pair together under one prefix.  Prefixes with too many
fingerprints are split again in the same way on the bits that are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.common import id_and_bytes, shuffle_tasks, stored
from ringside.llm.components import connected_components, local_roots

SUBTREE_ROWS = 20_000
_PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: bit set where over half of its shingles' XXH64 have it set."""
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) > shingle_words else [[b" ".join(words)]]
    shingles = map(b" ".join, zip(*runs)) if len(runs) > 1 else runs[0]
    n = len(runs[-1])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its 64-bit ``fingerprint`` as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint(x.as_py(), shingle_words) for x in batch["text"])
            codes = np.fromiter(found, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes)], ["doc_id", "fingerprint"])

    return id_and_bytes(docs).mapInArrow(run, "doc_id long, fingerprint long")


def trie_links(codes: np.ndarray, lo: np.ndarray, hi: np.ndarray, bits: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions whose codes differ in at most ``max_bits`` of the low ``bits`` bits.

    ``codes`` (unsigned) are sorted within each subtree ``lo[i]:hi[i]``, whose
    codes are distinct and share all higher bits.  A node is such a range too.
    """
    ones: dict[int, np.ndarray] = {}

    def middle(bit: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        return end - (ones[bit][end] - ones[bit][start])

    todo = [(bits, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differ = pairs
        if bit == 0:
            yield a, b
            continue
        bit -= 1
        a_mid, b_mid, same = middle(bit, a, a_end), middle(bit, b, b_end), a == b
        below = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, differ]),
                np.stack([a_mid, a_end, b_mid, b_end, differ]),
                np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same],
            ],
            axis=1,
        )
        a, a_end, b, b_end, differ = below
        below = below[:, (a < a_end) & (b < b_end) & (differ <= max_bits) & ~((a == b) & (a_end - a == 1))]
        if below.shape[1]:
            todo.append((bit, below))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _subtrees(nodes: DataFrame, max_bits: int, limit: int) -> list[tuple[int, DataFrame]]:
    """(length of the shared prefix, rows ``path, prefix, code, node``) for each depth at which subtrees are small enough."""
    parts, fixed, out = max_bits + 1, 0, []
    rows = nodes.select(F.lit(0).alias("path"), F.col("fingerprint").alias("code"), "node")
    while True:
        free = 64 - fixed
        width, low = free // parts, _signed((1 << free) - 1)
        turn = f"((code & {low}L) << (part * {width})) | shiftrightunsigned(code & {low}L, {free} - part * {width})"
        turned = f"CASE WHEN part = 0 THEN code ELSE (code & {~low}L) | (({turn}) & {low}L) END"
        rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        rows = rows.selectExpr(f"path * {parts} + part AS path", f"{turned} AS code", "node")
        fixed += width
        rows = stored(rows.withColumn("prefix", F.shiftrightunsigned("code", 64 - fixed)), "subtrees")
        crowded = stored(rows.groupBy("path", "prefix").count().filter(F.col("count") > limit).drop("count"), "crowded")
        if crowded.isEmpty() or (64 - fixed) // parts < 4:
            return [*out, (fixed, rows)]
        out.append((fixed, rows.join(crowded, ["path", "prefix"], "left_anti")))
        rows = rows.join(crowded, ["path", "prefix"], "left_semi").select("path", "code", "node")


def _link_task(fixed: int, max_bits: int) -> Callable[[pa.Table], pa.Table]:
    """Links within the subtrees of one task, cut down to one for each node."""

    def run(table: pa.Table) -> pa.Table:
        path, codes, node = (table[c].to_numpy() for c in ("path", "code", "node"))
        order = np.lexsort((codes.view(np.uint64), path))
        path, codes, node = path[order], codes[order].view(np.uint64), node[order]
        prefix = codes >> np.uint64(64 - fixed)
        cut = np.flatnonzero((path[1:] != path[:-1]) | (prefix[1:] != prefix[:-1])) + 1
        lo, hi = np.concatenate([[0], cut]), np.concatenate([cut, [len(codes)]])
        full, labels = hi - lo > 1, np.arange(len(codes))
        for a, b in trie_links(codes, lo[full], hi[full], 64 - fixed, max_bits):
            labels = local_roots(len(codes), a, b, labels)
        linked = labels != np.arange(len(codes))
        return pa.table({"a": node[linked], "b": node[labels[linked]]})

    return run


def near_fingerprints(nodes: DataFrame, max_bits: int = 3, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits`` of each other, directly or in steps.

    ``nodes`` has distinct ``fingerprint`` values, each with a long ``node``.
    Within a task the links found are cut down to one for each node, so a dense
    group gives as many rows as it has members and not its square.
    """
    tasks = shuffle_tasks(nodes)
    links = None
    for fixed, rows in _subtrees(nodes, max_bits, subtree_rows):
        buckets = max(tasks, rows.count() // 200_000 + 1)
        bucket = F.pmod(F.hash("path", "prefix"), F.lit(buckets)).alias("bucket")
        found = rows.select("path", "code", "node", bucket).groupBy("bucket").applyInArrow(_link_task(fixed, max_bits), "a long, b long")
        links = found if links is None else links.unionAll(found)
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` reachable by links.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of
    fewer words than a shingle is one shingle; a null or empty text has the
    fingerprint zero, linked like any other.  Repeated rows keep their number.
    """
    codes = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(codes.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    parts = connected_components(near_fingerprints(nodes, max_bits, subtree_rows))
    groups = stored(nodes.join(parts, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    return codes.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
