"""Exact nearest vectors by branch and bound over columns.

Vectors are cut into blocks of bounded size, and every block of queries meets
every block of candidates in a task of its own.  There the candidates lie
dimension by dimension.  After each group of dimensions, a candidate whose
score so far plus the most that its remaining length can add stays below the
k-th best guaranteed score is dropped, and the survivors are packed together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestscope.session import read_table

TOP = 20
QUERY_EVERY = 20
SCALE = 64
QUERY_BLOCK = 2048
VECTOR_BLOCK = 16384
DIMS_AT_ONCE = 16
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def best_scores(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, alive: np.ndarray, k: int):
    """Candidates that may be among the k best, with their exact inner products.

    ``columns`` holds one row per dimension; ``rest[b]`` the length of each
    candidate from dimension group b on.
    """
    score = np.zeros(len(alive))
    for b, at in enumerate(range(0, len(query), DIMS_AT_ONCE)):
        if len(alive) > k and b:
            # A little slack covers the rounding of the lengths; scores themselves are whole numbers.
            open_ = np.linalg.norm(query[at:]) * rest[b][alive] * (1 + 1e-9)
            least = np.partition(score - open_, len(alive) - k)[len(alive) - k]
            stays = score + open_ >= least
            alive, score = alive[stays], score[stays]
        part = columns[at:at + DIMS_AT_ONCE]
        score = score + query[at:at + DIMS_AT_ONCE] @ (part if len(alive) == part.shape[1] else part[:, alive])
    return alive, score


def _search(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            ids = vectors["vec_id"].to_numpy()
            matrix = np.stack(vectors["vector"].to_numpy(zero_copy_only=False)).astype(float)
            columns = np.ascontiguousarray(matrix.T)
            rest = np.sqrt(np.stack([(columns[at:] ** 2).sum(axis=0) for at in range(0, len(columns), DIMS_AT_ONCE)]))
            for query_id, query in zip(queries["vec_id"].to_numpy(), queries["vector"].to_numpy(zero_copy_only=False)):
                alive, score = best_scores(query.astype(float), columns, rest, np.flatnonzero(ids != query_id), k)
                best = np.lexsort((ids[alive], -score))[:k]
                found.append((np.full(len(best), query_id), ids[alive[best]], score[best].astype(np.int64)))
        cols = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), cols)))
    return search


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and ``vector``, an array of whole numbers; scores
    are exact below 2^53.  Only vectors of the query's own length compare.
    Rows that share the query's id count as the query itself.  Ties go to the
    smaller vec_id.  Rows with a null id or vector take no part.  No queries
    or no vectors give no rows.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0)
    queries, vectors = queries.where(usable).dropDuplicates(["vec_id"]), vectors.where(usable)
    query_blocks = math.ceil(queries.count() / QUERY_BLOCK) or 1
    blocks = max(math.ceil(vectors.count() / VECTOR_BLOCK), 2 * spark.sparkContext.defaultParallelism)

    def dealt(df: DataFrame, n: int, own: str, others: int, other: str) -> DataFrame:
        """Each row in a block of its own table, once for every block of the other."""
        return df.select("vec_id", "vector", F.size("vector").alias("dims"),
                         F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    keys = ["dims", "query_block", "vector_block"]
    left = dealt(queries, query_blocks, "query_block", blocks, "vector_block").groupBy(*keys)
    right = dealt(vectors, blocks, "vector_block", query_blocks, "query_block").groupBy(*keys)
    found = left.cogroup(right).applyInArrow(_search(k), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector = floor(64 x); without rows that hold null or non-finite components."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(sound).select("vec_id", F.transform(wide, lambda x: F.floor(SCALE * x)).alias("vector"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_inner_products(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
