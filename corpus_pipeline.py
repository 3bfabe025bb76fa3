"""Prepare a corpus for training: filter, remove near-duplicates and repeats, mix, encode.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before it kept, and returns a
DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.llm import mixing, pieces, repeats, rules, simhash
from offerscope.llm.storage import store
from offerscope.sources.tables import table_path


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as it is after texts were cut."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that an earlier document has; those left without words go."""
    return _measured(repeats.without_repeats(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A mixture with the sources weighted 5, 2, 1 and so on; a document taken twice has two rows."""
    return _measured(mixing.mixed_documents(docs, mixing.cycled_weights(docs)))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of every document: (``doc_id``, ``source``, ``ids``, ``n_tokens``)."""
    ids = docs.select("doc_id", "source", pieces.encode(F.col("text"), pieces.default_model()).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("source mixture", mixed_sources),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``root``, storing each one's result."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
