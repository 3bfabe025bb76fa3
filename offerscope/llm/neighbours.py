"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A pseudo-rotation (random sign flips and Hadamard transforms) turns a unit vector and notes the signed axis it then
lies closest to. A table joins the axes of two rotations into one bucket. A query also looks into the buckets of the
next closest pairs of axes, and all candidates found in any table are ranked by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.llm.storage import store

#: Vectors and queries that a task compares at once.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 15, 1 << 12
_FOUND = "query_id long, vec_id long, score double"


def _rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of sign flips and Hadamard transforms, padded to a power of two."""
    size = 1 << max(0, int(x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        x, half = x * flips, 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
        x /= np.sqrt(size)
    return x


def _buckets(vector: Column, tables: int, probes: int) -> Column:
    """A vector's ``probes`` closest buckets of each table, as numbers ``table * 2 ** 40 + pair of axes``."""

    @F.pandas_udf("array<long>")
    def of(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            for at in np.array_split(np.flatnonzero(sizes == size), 1 + len(vectors) // 500):
                x = np.stack(vectors.iloc[at].to_list()).astype(float) if len(at) else np.zeros((0, size))
                found = []
                for table in range(tables):
                    first, second = (np.concatenate([r, -r], axis=1) for r in (_rotated(x, 2 * table), _rotated(x, 2 * table + 1)))
                    if probes == 1:
                        pairs = (first.argmax(axis=1) * first.shape[1] + second.argmax(axis=1))[:, None]
                    else:
                        closeness = (first[:, :, None] + second[:, None, :]).reshape(len(x), -1)
                        pairs = np.argpartition(-closeness, min(probes, closeness.shape[1]) - 1, axis=1)[:, :probes]
                    found.append(pairs + (table << 40))
                for i, row in zip(at, np.concatenate(found, axis=1)):
                    out.iloc[i] = row
        return out

    return of(vector)


def _matrix(rows: pa.Table, name: str = "vector") -> np.ndarray:
    values = rows.column(name).combine_chunks().flatten().to_numpy()
    return values.astype(np.int64 if name == "buckets" else float).reshape(rows.num_rows, -1)


def _best_of_block(k: int, enough: int):
    """The ``k`` best candidates of each query among the vectors of a block."""

    def of(queries: pa.Table, points: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if queries.num_rows and points.num_rows:
            q, p = _matrix(queries), _matrix(points)
            q_ids = queries.column("query_id").to_numpy()
            p_ids, once = np.unique(points.column("vec_id").to_numpy(), return_index=True)
            p = p[once]
            q_norms, p_norms = np.sqrt((q * q).sum(axis=1)), np.sqrt((p * p).sum(axis=1))
            # The hash tables of the block: its buckets in order, with the vector that each entry stands for.
            entries = _matrix(points, "buckets")[once]
            order = np.argsort(entries, axis=None, kind="stable")
            buckets, members = entries.ravel()[order], order // entries.shape[1]
            for i, probed in enumerate(_matrix(queries, "buckets")):
                first, last = (np.searchsorted(buckets, probed, side) for side in ("left", "right"))
                sizes = last - first
                met = np.zeros(len(p), bool)
                met[members[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]] = True
                if met.sum() < enough:
                    met[:] = True
                mine = np.flatnonzero(met & (p_ids != q_ids[i]))
                rough = (p[mine] @ q[i]) / (p_norms[mine] * q_norms[i])
                least = np.partition(rough, -k)[-k] if len(rough) > k else -2.0
                near = mine[rough >= least - 1e-9]
                score = (p[near] * q[i]).sum(axis=1) / (p_norms[near] * q_norms[i])
                best = np.lexsort((p_ids[near], -score))[:k]
                found[0].append(np.full(len(best), q_ids[i]))
                found[1].append(p_ids[near][best])
                found[2].append(score[best])
        arrays = [np.concatenate(f) if f else np.array([], t) for f, t in zip(found, (np.int64, np.int64, float))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), arrays)))

    return of


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null or zero, and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 24, probes: int = 50, enough: int = 1400,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every row where ``is_query`` holds: (``query_id``, ``rank``, ``vec_id``, ``score``).

    All rows are indexed, in blocks of about 16,000 to 32,000. A query looks into ``probes`` buckets of each table; where
    that finds fewer than ``enough`` candidates in a block, it is compared with the whole block. With the default
    settings and 64 dimensions a query meets about a tenth of all vectors. ``score`` is the cosine in double precision;
    ties go to the smaller id. Rows with the query's own id are no candidates, rows that repeat an id count once, and
    only vectors of equal length are compared. Rows without an id or a usable vector take no part. Blocks are drawn by
    id, so a bucket with very many copies is spread over all of them.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).withColumn("width", F.size("vector"))
    counted = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = (1 + n // most for n, most in zip(counted, (BLOCK_ROWS, BLOCK_QUERIES)))

    def drawn(among: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(among)).cast("int")

    def every(among: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(among - 1)))

    points = store(rows.select("width", "vec_id", "vector", _buckets(F.col("vector"), tables, 1).alias("buckets")), "vector-index")
    queries = store(rows.where("asks").select("width", F.col("vec_id").alias("query_id"), "vector", drawn(query_blocks).alias("query_block"),
                                              _buckets(F.col("vector"), tables, probes).alias("buckets")), "vector-queries")
    group = ["width", "block", "query_block"]
    scored = queries.select("*", every(blocks).alias("block")).groupBy(*group).cogroup(
        points.select("*", drawn(blocks).alias("block"), every(query_blocks).alias("query_block")).groupBy(*group)).applyInArrow(
        _best_of_block(k, enough), _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
