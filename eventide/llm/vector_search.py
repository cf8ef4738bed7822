"""Exact top-k vectors by inner product with three-phase uniform thresholds.

The components of a vector are split into two halves, so a score is the sum of
two partial scores.

1. Every task lists its best rows per query and half, with their full scores.
   The k-th best of them is a safe cutoff: the true k-th score is no lower.
2. The cutoffs are broadcast. A row can only reach a cutoff if one half
   reaches half of it, so every task keeps the rows that do.
3. Their remaining halves are added exactly, and the k best are kept.

Queries go through in blocks of bounded size against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import workspace
from eventide.llm.tables import read_table

TOP = 5
# Queries of a block, on average. A block is broadcast with its cutoffs: 4,096
# queries of 1,000 components take about 33 MB.
QUERY_BLOCK = 4_096
# Rows that meet a block at once, and the most scores that they may have with it:
# each of the few arrays of scores then takes 16 MB.
_ROWS = 2_048
_CELLS = 1 << 21
_SCORES = "query_id long, vec_id long, score long"


def usable_vector(vector: Column) -> Column:
    """False for null, and for vectors holding null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def quantized(vector: Column, scale: int = 256) -> Column:
    """Components as integers: floor(scale * x), in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    sizes = np.diff(np.asarray(vectors.offsets))
    flat = np.asarray(vectors.flatten(), np.int64)
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[column < width], column[column < width]] = flat[column < width]
    return out


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point, which is faster, where every
    sum stays below 2**53."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, queries.shape[1])
    if largest < 2**53:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best entries, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    ordered = query[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < k]


def _search(rows: DataFrame, block, k: int, cutoffs=None) -> DataFrame:
    """Candidates of each task: phase 1 without cutoffs, phases 2 and 3 with."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        width = queries.shape[1]
        half = width // 2
        step = max(1, min(_ROWS, _CELLS // len(ids)))
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                vec, x = np.asarray(part.column("id"), np.int64), _matrix(part.column("vector"), width)
                left, right = _products(queries[:, :half], x[:, :half]), _products(queries[:, half:], x[:, half:])
                own = ids[:, None] == vec[None, :]
                if cutoffs is None:
                    near = np.zeros(own.shape, bool)
                    for scores in (left, right):
                        top = np.argpartition(np.where(own, np.iinfo(np.int64).min, scores), -min(k, len(vec)), axis=1)
                        np.put_along_axis(near, top[:, -min(k, len(vec)):], True, axis=1)
                else:
                    needed = cutoffs.value[:, None]
                    near = (2 * left >= needed) | (2 * right >= needed)
                q, r = np.nonzero(near & ~own)
                found = [ids[q], vec[r], left[q, r] + right[q, r]]
                if cutoffs is not None:
                    enough = found[2] >= cutoffs.value[q]
                    found = [f[enough] for f in found]
                held = [np.concatenate(x) for x in zip(held, found)]
                keep = _best(*held, k)
                held = [h[keep] for h in held]
        yield pa.RecordBatch.from_arrays([pa.array(h) for h in held], names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(search, _SCORES)


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search_exact(
    spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = TOP, id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k highest scores of every query row against all other rows:
    query_id, rank (from 1), vec_id, score.

    ``is_query`` is a condition on the input. Ties go to the smaller id, and a
    query with fewer other rows gets all of them. Null ids and unusable
    vectors take no part; a vector shorter than the longest query is filled
    with zeros, and components beyond it are ignored. Repeated rows count once.
    """
    rows = vectors.filter(usable_vector(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), quantized(F.col(vector_col)).alias("vector"), is_query.alias("is_query"))
    rows = workspace.materialize(rows.dropDuplicates(["id", "vector"]), spark, "search-rows")
    queries = rows.filter("is_query").select("id", "vector")
    count = queries.count()
    blocks = -(-count // QUERY_BLOCK)
    results = None
    for nth in range(blocks):
        chosen = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == nth).collect()
        if not chosen:
            continue
        width = max(2, max(len(q.vector) for q in chosen))
        ids = np.array([q.id for q in chosen], np.int64)
        block = spark.sparkContext.broadcast((ids, np.array([q.vector + [0] * (width - len(q.vector)) for q in chosen], np.int64)))
        listed = _ranked(_search(rows.select("id", "vector"), block, k), k).filter(F.col("rank") == k)
        safe = {r.query_id: r.score for r in listed.select("query_id", "score").collect()}
        lowest = np.iinfo(np.int64).min // 4
        cutoffs = spark.sparkContext.broadcast(np.array([safe.get(int(i), lowest) for i in ids], np.int64))
        found = _ranked(_search(rows.select("id", "vector"), block, k, cutoffs), k)
        stored = workspace.materialize(found, spark, "search-results")
        results = stored if results is None else results.unionByName(stored)
    if results is None:
        results = spark.createDataFrame([], _SCORES).withColumn("rank", F.lit(0))
    return results.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return search_exact(spark, read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
