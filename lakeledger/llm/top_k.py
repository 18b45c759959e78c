"""Exact nearest vectors by branch and bound over blocks of dimensions.

Vectors are cut into blocks of rows, and every block of queries meets every block of candidates in a task of
its own.  There the vectors are laid out by dimension.  Scores grow block of dimensions by block; what the
remaining dimensions can add is at most the product of the vectors' remaining lengths, so candidates that can
no longer reach a query's best are dropped and the surviving ones are packed together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 16
#: Queries that share the packing of their surviving candidates.
_TOGETHER = 64


def _matrix(vectors: pd.Series, width: int, kind: type = float) -> np.ndarray:
    """Whole-number vectors as columns, shorter ones filled with zeros."""
    out = np.zeros((width, len(vectors)), kind)
    for i, v in enumerate(vectors):
        out[:len(v), i] = v if kind is float else [int(x) for x in v]
    return out


def _remaining(columns: np.ndarray) -> np.ndarray:
    """Length of each vector's part from every block of dimensions on; one more row of zeros at the end."""
    squares = np.add.reduceat(columns ** 2, np.arange(0, len(columns), DIMENSIONS), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], 0)[::-1], np.zeros(columns.shape[1])]))


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """(row, query_id, vec_id, score): each query's ``k`` best among the candidates of other ids, ties to the smaller vec_id."""
    candidates = candidates.sort_values("vec_id", kind="stable")
    width = max(1, *(len(v) for v in queries["vector"]), *(len(v) for v in candidates["vector"]))
    left, right = _matrix(queries["vector"], width), _matrix(candidates["vector"], width)
    # Floating-point sums are exact below 2**53; larger ones are summed as Python's whole numbers.
    exact = np.abs(left).max() * np.abs(right).max() * width < 2 ** 53
    left_rest, right_rest = _remaining(left), _remaining(right)
    ids, result = candidates["vec_id"].to_numpy(), []
    for begin in range(0, left.shape[1], _TOGETHER):
        own = slice(begin, begin + _TOGETHER)
        names, rows = queries["vec_id"].to_numpy()[own], queries["row"].to_numpy()[own]
        alive, scores = np.arange(len(ids)), np.zeros((len(names), len(ids)))
        for block in range(len(left_rest) - 1 if exact else 0):
            dims = slice(block * DIMENSIONS, (block + 1) * DIMENSIONS)
            scores += left[dims, own].T @ right[dims, alive]
            if len(alive) > k:
                margin = left_rest[block + 1, own, None] * right_rest[block + 1, alive] * (1 + 1e-9)
                # Rows of a query's own id do not count, neither as results nor for the bound.
                least = np.where(names[:, None] == ids[alive], -np.inf, scores - margin)
                kept = (scores + margin >= np.partition(least, -k, axis=1)[:, -k, None]).any(0)
                alive, scores = alive[kept], scores[:, kept]
        if not exact:
            scores = _matrix(queries["vector"].iloc[own], width, object).T @ _matrix(candidates["vector"], width, object)
        for name, row, score in zip(names, rows, scores, strict=True):
            others = np.flatnonzero(ids[alive] != name)
            best = others[np.argsort(-score[others], kind="stable")[:k]]
            result.append(pd.DataFrame({"row": row, "query_id": name, "vec_id": ids[alive[best]], "score": [int(x) for x in score[best]]}))
    return pd.concat(result)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with all other vectors.

    Both tables hold (vec_id, vector), the vectors as arrays of whole numbers.  Equal scores go to the smaller
    vec_id; scores have to fit into a long.  NULL vectors and ids take no part; of vectors of different length the missing
    components count as 0.  With fewer than ``k`` other vectors all are returned.  Rows that share an id are vectors of
    their own, but none is a result for a query of that id; every query row has its own ranks.
    """
    vectors, queries = (t.select("vec_id", "vector").where("vec_id is not null and vector is not null")
                        for t in (vectors, queries))
    queries = queries.withColumn("row", F.monotonically_increasing_id())
    n, m = (t.count() // block_rows + 1 for t in (vectors, queries))

    def blocks(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Deal rows to blocks and send every block to all blocks of the other side."""
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    pairs = blocks(queries, "q", m, "v", n).groupBy("q", "v").cogroup(blocks(vectors, "v", n, "q", m).groupBy("q", "v"))
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []})
        return best_of_block(left, right, k)

    best = pairs.applyInPandas(run, f"row long, query_id {kind}, vec_id {kind}, score long")
    order = Window.partitionBy("row").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
