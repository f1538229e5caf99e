"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (sign flips and fast Hadamard transforms, three times)
turns each unit vector, and its hash is the signed axis it then lies nearest
to.  Every table uses its own rotation.  A row sits in one bucket per table; a
query looks into the buckets of its several nearest axes.  Candidates are
ranked by their exact inner product on the original vectors.

Buckets of small tables hold too few rows, so those are compared whole, and so
are queries of larger ones whose buckets hold fewer rows than asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnview.session import checkpoint_root

#: Rows of one bucket that are compared with a block of queries in one task.
BUCKET_ROWS = 20_000
#: A query looks into further buckets of a hash table until they hold so many rows for each one it asks for.
ROWS_PER_RESULT = 10


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows of ``x`` (their width a power of two) turned by the pseudo-rotation ``seed``."""
    rng = np.random.default_rng(seed)
    n, width = x.shape
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            x = x.reshape(n, -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2)
            half *= 2
        x = x.reshape(n, width) / np.sqrt(width)
    return x


def nearest_axes(vectors: np.ndarray, tables: int) -> np.ndarray:
    """For each row and table all signed axes, nearest first, as bucket numbers."""
    n, dim = vectors.shape
    width = 1 << max(dim - 1, 0).bit_length()
    # The length of a vector doesn't change its nearest axis; scaling keeps extreme ones finite.
    x = np.zeros((n, width))
    x[:, :dim] = vectors / np.abs(vectors).max(1, keepdims=True)
    found = []
    for table in range(tables):
        turned = rotate(x, table)
        signed = np.concatenate([turned, -turned], 1)
        found.append(np.argsort(-signed, 1, kind="stable") + table * 2 * width)
    return np.stack(found, 1)


def _buckets(vector: Column, tables: int, probes: int, rows: int = 0, sizes: dict[int, dict[int, int]] | None = None) -> Column:
    """The ``probes`` nearest buckets in each table, and more until they hold ``rows`` rows.

    ``sizes`` gives the rows in every bucket for each dimension.
    """

    def chosen(axes: np.ndarray, held: dict[int, int]) -> np.ndarray:
        if not rows:
            return axes[:, :probes].ravel()
        before = np.cumsum([[held.get(b, 0) for b in table] for table in axes.tolist()], 1)
        before = np.concatenate([np.zeros((len(axes), 1), np.int64), before[:, :-1]], 1)
        return axes[(before < rows) | (np.arange(axes.shape[1]) < probes)]

    @F.pandas_udf("array<int>")
    def of(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for dim, there in vectors.groupby(vectors.map(len)).groups.items():
            if dim:
                held = (sizes or {}).get(dim, {})
                place = vectors.index.get_indexer(there)
                for i, axes in zip(place, nearest_axes(np.stack(vectors.loc[there]), tables), strict=True):
                    out.iat[i] = chosen(axes, held).astype(np.int32)
        return out

    return of(vector)


def usable(vector: Column) -> Column:
    """Vectors with a direction: not null or zero, every component finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda c: c != 0)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _compared(asked: DataFrame, held: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows that each query meets.

    ``asked`` (``query_id, asked``) and ``held`` (``ids, v``) meet where their
    ``bucket`` and ``share`` are equal; each share returns at most ``k`` rows for a query.
    """

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        out = []
        for dim in set(map(len, asking["asked"])) if len(there) else ():
            rows = there[there["v"].map(len) == dim]
            if not len(rows):
                continue
            matrix = np.stack(rows["v"])
            counts = rows["ids"].map(len).to_numpy()
            ids, owner = np.concatenate(rows["ids"].to_list()), np.repeat(np.arange(len(rows)), counts)
            some = asking[asking["asked"].map(len) == dim]
            for query_id, vector in zip(some["query_id"], some["asked"], strict=True):
                scores = (matrix * vector).sum(1)[owner]
                others = ids != query_id
                best = _best(scores[others], ids[others], k)
                out.append((np.full(len(best), query_id), ids[others][best], scores[others][best]))
        columns = map(np.concatenate, zip(*out, strict=True)) if out else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = (
        asked.groupBy("bucket", "share")
        .cogroup(held.groupBy("bucket", "share"))
        .applyInPandas(compare, "query_id long, vec_id long, score double")
    )
    # A pair can meet in several tables; the ranking is cut to k rows before it is shuffled.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 8, probes: int = 12
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest rows found, best first.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries, which never find themselves.  The score is the inner product in
    double precision; ties go to the smaller ``vec_id``.  Rows that are not
    :func:`usable` or lack an id take no part, and vectors are only compared
    with others of their dimension.  A query has fewer than ``k`` rows only if
    there are no more to compare it with.

    Equal vectors are kept once with their ``k + 1`` smallest ids, which are
    all that can rank.  Buckets are dealt out in shares of bounded size.
    """
    checkpoint_root(vectors.sparkSession)
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), v.alias("v"), is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("v")))
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("v").alias("asked"))
    smallest = F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1)
    # Salted first, so that a vector shared by very many rows is reduced in shares.
    shares = rows.groupBy("v", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("salt")).agg(smallest.alias("ids"))
    distinct = shares.groupBy("v").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")
    ).checkpoint()
    held = distinct.select("ids", "v", F.explode(_buckets(F.col("v"), tables, 1)).alias("bucket")).checkpoint()
    # At most tables * 4 * dimension rows for every dimension.
    counts: dict[int, dict[int, int]] = {}
    for dim, bucket, n in held.groupBy(F.size("v"), "bucket").count().collect():
        counts.setdefault(dim, {})[bucket] = n
    sizes = held.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("shares"))
    share = F.pmod(F.xxhash64("v"), F.col("shares")).cast("int").alias("share")
    held = held.join(sizes, "bucket").select("bucket", share, "ids", "v")
    every = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    looked = _buckets(F.col("asked"), tables, probes, ROWS_PER_RESULT * k + 1, counts)
    asked = queries.select("query_id", "asked", F.explode(looked).alias("bucket"))
    return _compared(asked.join(sizes, "bucket").select("bucket", every, "query_id", "asked"), held, k)
