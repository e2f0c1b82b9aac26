"""From raw documents to packed training sequences.

Toxic texts go, equal and nearly equal texts are reduced to one, sources are
mixed to their target weights, and the rest is packed.  Each stage takes the
documents that the one before has left and is stored before the next begins.

Rows are judged one by one, also where several share a ``doc_id`` or have none.
A null text counts as empty.  An empty table stays empty, and columns beside
``doc_id``, ``text`` and ``source`` are passed on unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringside.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from ringside.llm.common import stored, without


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, calls toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~toxicity.held_out_fold())
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest document of each group of texts that are equal but for white space.

    Null and empty texts are one group.  Of documents equally long the smallest ``doc_id`` stays.
    """
    return without(docs, lambda d: exact_dedup.exact_duplicates(d).filter("NOT kept"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of texts with linked SimHash fingerprints."""
    return without(docs, lambda d: simhash.near_duplicates(d, shingle_words=3, max_bits=3).filter("doc_id != component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents until each source has its share of the words."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and place it in sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("remove toxic", remove_toxic),
    ("remove exact duplicates", remove_exact_duplicates),
    ("remove near-duplicates", remove_near_duplicates),
    ("mix sources", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
