"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.llm.components import connected_components
from offerscope.llm.storage import store
from offerscope.llm.words import offsets, word_bytes

BITS = 64
SEED = 42
_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit number.

    A-Z are lower-cased; each run of ``shingle_words`` words, joined by spaces, is hashed with
    XXH64. A bit is set if more than half of the hashes have it. A text of fewer words is one
    shingle, and one without words has the fingerprint 0.
    """
    parts = word_bytes(text)
    if not parts:
        return 0
    joined = b" ".join(parts).lower()
    starts, ends = offsets(parts)
    size = min(shingle_words, len(parts))
    starts, ends = starts[: len(parts) - size + 1], ends[size - 1 :]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _AT_ONCE):
        spans = zip(starts[at : at + _AT_ONCE].tolist(), ends[at : at + _AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Column form of :func:`text_fingerprint`."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _block_keys(max_distance: int) -> Column:
    """Keys of a fingerprint such that any two within ``max_distance`` bits share at least one.

    The bits are cut into ``max_distance + 2`` blocks. Differing bits spoil at most
    ``max_distance`` of them, so two blocks agree; each pair of blocks is a key.
    """
    blocks = max_distance + 2
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    fp = F.col("fp")

    def block(i: int) -> Column:
        mask = (1 << (cuts[i + 1] - cuts[i])) - 1
        return F.shiftrightunsigned(fp, cuts[i]).bitwiseAND(F.lit(mask))

    return F.array(*[
        F.struct(F.lit(n).alias("pair"), (F.shiftleft(block(i), 32) + block(j)).alias("bits"))
        for n, (i, j) in enumerate(combinations(range(blocks), 2))
    ])


def _in_blocks(points: DataFrame, max_distance: int) -> DataFrame:
    return points.withColumn("key", F.explode(_block_keys(max_distance))).select("key.pair", "key.bits", *points.columns)


def _close(max_distance: int, a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= max_distance


def _links_in_order(points: DataFrame, max_distance: int) -> DataFrame:
    """Links between fingerprints that stand next to each other in a sorted block.

    Blocks are cut by range, so a block of any size spreads over tasks. This finds most links of
    a dense group in linear work; :func:`_links_between` finds what is left.
    """

    def neighbours(batches):
        for rows in batches:
            pair, bits, fp, node = (rows[c].to_numpy() for c in ("pair", "bits", "fp", "node"))
            found = []
            for step in (1, 2, 3):
                near = (pair[step:] == pair[:-step]) & (bits[step:] == bits[:-step])
                near &= np.bitwise_count((fp[step:] ^ fp[:-step]).view(np.uint64)) <= max_distance
                at = np.flatnonzero(near)
                found.append(pd.DataFrame({"a": node[at], "b": node[at + step]}))
            yield pd.concat(found)

    ordered = _in_blocks(points, max_distance).repartitionByRange("pair", "bits", "fp").sortWithinPartitions("pair", "bits", "fp")
    return ordered.mapInPandas(neighbours, "a long, b long")


def _links_between(points: DataFrame, max_distance: int) -> DataFrame:
    """All links between fingerprints of different components that share a block.

    Of the components that meet in a block, the one with the most members is compared only with
    the others' members, never with itself, so a dense group that is already one component
    costs nothing.
    """
    members = _in_blocks(points, max_distance)
    sizes = members.groupBy("pair", "bits", "component").count()
    met = sizes.groupBy("pair", "bits").agg(
        F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("components")
    ).where("components > 1").select("pair", "bits", F.col("most.component").alias("main"))
    mixed = store(members.join(met, ["pair", "bits"]), "mixed-blocks")
    a, b = mixed.where("component <> main").alias("a"), mixed.alias("b")
    return a.join(b, ["pair", "bits"]).where(
        (F.col("a.component") != F.col("b.component")) & _close(max_distance, F.col("a.fp"), F.col("b.fp"))
    ).select(F.col("a.component").alias("a"), F.col("b.component").alias("b"))


def _relabel(points: DataFrame, components: DataFrame) -> DataFrame:
    moved = components.select(F.col("node").alias("component"), F.col("component").alias("to"))
    return points.join(moved, "component", "left").withColumn("component", F.coalesce("to", "component")).drop("to")


def near_duplicates(docs: DataFrame, max_distance: int = 4, shingle_words: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row (``doc_id``, ``fp``, ``component_id``) for each row of ``docs``.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and documents reachable
    over links form a component, named by its smallest id. All links count, whatever the size of
    a group. A null or empty text has the fingerprint 0 and is linked like any other. Repeated
    rows stay repeated. A row without an id gets the component of the documents that share its
    fingerprint, or null if none of them has an id.
    """
    prints = store(docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fp")),
                   "fingerprints")
    points = store(prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"), "points")
    first = connected_components(_links_in_order(points, max_distance))
    points = store(_relabel(points.withColumn("component", F.col("node")), first), "points")
    rest = connected_components(_links_between(points, max_distance))
    return prints.join(_relabel(points, rest).select("fp", F.col("component").alias("component_id")), "fp", "left").select(
        "doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, max_distance: int = 4, shingle_words: int = 4) -> DataFrame:
    """The documents whose id names their component, with the columns of ``docs``.

    Rows without an id are kept: nothing tells them apart, so none can stand for the others.
    Repeated rows of a kept id stay repeated.
    """
    found = near_duplicates(docs, max_distance, shingle_words)
    gone = found.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
