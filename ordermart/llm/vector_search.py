"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are cut into blocks of similar ones.  For each query the blocks are ordered by the
most that any of their vectors could score (the sum of the components' largest products), and
scored in that order until no block left can reach the query's k-th score.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.materialize import materialize
from ordermart.session import ship_package

SCALE = 64
# Vectors of a block, and vectors and queries that one task holds.
BLOCK, ROWS, QUERIES = 256, 40_000, 4_000
# Vectors that the others are arranged around before they are cut into blocks.
PIVOTS = 64
# Products below this are exact in floating point, which multiplies matrices faster.
EXACT = 1 << 53


def quantized(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Stored id, codes (floor of each component times ``scale``, as 64-bit numbers) and size.

    Vectors that are null, empty or hold a null or non-finite component are left out; of rows
    that repeat an id, the one with the smallest codes stays; null ids are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes, sizes = [], [], []
            for row, value in enumerate(batch.column(1)):
                x = np.array([np.nan]) if not value.is_valid else value.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if len(x) and np.isfinite(x).all():
                    ids.append(row)
                    codes.append(np.floor(x * scale).astype("<i8").tobytes())
                    sizes.append(len(x))
            own = batch.column(0).take(pa.array(ids, pa.int64()))
            yield pa.RecordBatch.from_arrays([own, pa.array(codes, pa.binary()), pa.array(sizes, pa.int32())], names=["id", "codes", "size"])

    fields = T.StructType(
        [T.StructField("id", vectors.schema[key].dataType), T.StructField("codes", T.BinaryType()), T.StructField("size", T.IntegerType())]
    )
    found = vectors.filter(F.col(key).isNotNull()).select(key, vector).mapInArrow(encode, fields)
    return materialize(found.groupBy("id").agg(F.min(F.struct("codes", "size")).alias("v")).select("id", "v.*"), "vectors")


def _blocks(x: np.ndarray) -> list[np.ndarray]:
    """Rows of each block: vectors around the same pivot stand together."""
    pivots = x[np.linspace(0, len(x) - 1, min(PIVOTS, len(x))).astype(int)]
    near = (x @ pivots.T).argmax(axis=1)
    order = np.argsort(near, kind="stable")
    return np.split(order, range(BLOCK, len(x), BLOCK))


def best_scores(ids: np.ndarray, x: np.ndarray, own: np.ndarray, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (-1: none) and scores of each query's ``k`` best vectors; ``ids`` ascend."""
    blocks = _blocks(x)
    high = np.stack([x[b].max(axis=0) for b in blocks])
    low = np.stack([x[b].min(axis=0) for b in blocks])
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    least = np.iinfo(np.int64).min
    score = np.full((len(q), k), least)
    row = np.full((len(q), k), -1)
    open_ = np.arange(len(q))
    for step in range(len(blocks)):
        block = order[open_, step]
        # An equal score may still win by its smaller id.
        reaches = bounds[open_, block] >= score[open_, -1]
        open_, block = open_[reaches], block[reaches]
        for b in np.unique(block):
            mine = open_[block == b]
            rows = np.sort(blocks[b])
            new = (q[mine] @ x[rows].T).astype(np.int64)
            new[ids[rows] == own[mine, None]] = least
            scores = np.hstack([score[mine], new])
            which = np.hstack([row[mine], np.broadcast_to(rows, new.shape)])
            best = np.lexsort((which, ~scores), axis=1)[:, :k]
            score[mine] = np.take_along_axis(scores, best, 1)
            row[mine] = np.where(score[mine] > least, np.take_along_axis(which, best, 1), -1)
    return row, score


def top_scores(
    vectors: DataFrame, queries: str, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """query_id, rank (from 1), the found vector's id and its score, for each query's ``k`` best.

    ``queries`` is the condition on ``id`` that makes a vector a query; all other vectors of
    the same length are its candidates.  Ties go to the smaller id; a query with fewer
    candidates gets them all.
    """
    ship_package(vectors.sparkSession)
    stored = quantized(vectors, key, vector, scale)
    asked = stored.filter(queries)
    # Blocks of queries meet blocks of vectors, each small enough for one task.
    parts = 1 + stored.count() // ROWS
    asking = 1 + asked.count() // QUERIES
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")
    block = F.pmod(F.xxhash64("id"), F.lit(asking)).alias("block")

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)

    left = stored.select("id", "codes", "size", part, every(asking, "block")).groupBy("size", "part", "block")
    right = asked.select("id", "codes", "size", every(parts, "part"), block).groupBy("size", "part", "block")

    def search(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(asking):
            return pd.DataFrame(columns=["query_id", key, "score"])
        candidates = candidates.sort_values("id")
        ids, own = candidates["id"].to_numpy(), asking["id"].to_numpy()
        x, q = (np.frombuffer(b"".join(t["codes"]), "<i8").reshape(len(t), -1) for t in (candidates, asking))
        if int(np.abs(x).max()) * int(np.abs(q).max()) * x.shape[1] < EXACT:
            x, q = x.astype(np.float64), q.astype(np.float64)
        row, score = best_scores(ids, x, own, q, k)
        found = row >= 0
        return pd.DataFrame({"query_id": np.repeat(own, found.sum(axis=1)), key: ids[row[found]], "score": score[found]})

    kind = vectors.schema[key].dataType.simpleString()
    found = left.cogroup(right).applyInPandas(search, f"query_id {kind}, {key} {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")
