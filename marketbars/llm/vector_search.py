"""Exact nearest vectors by inner product, pruned with segment statistics.

Cut two vectors into segments.  By the Cauchy-Schwarz inequality their inner product
is at most the sum over segments of length * (mean * mean + deviation * deviation).
Few long segments give a cheap, loose bound, many short ones a tighter one.
Candidates are bounded coarse to fine; only those that could still enter a query's
best k are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, Window as W

RESOLUTIONS = (4, 16)  # segments a vector
ROWS_A_BLOCK = 8192
QUERIES_A_BLOCK = 4096


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """For each row its segments' means and deviations, scaled so that two rows' product bounds the vectors' product."""
    cuts = np.linspace(0, x.shape[1], min(segments, max(1, x.shape[1])) + 1).astype(int)
    parts = [x[:, a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    root = np.sqrt([max(1, p.shape[1]) for p in parts])
    mean = np.stack([p.mean(axis=1) if p.shape[1] else np.zeros(len(x)) for p in parts], 1)
    spread = np.stack([p.std(axis=1) if p.shape[1] else np.zeros(len(x)) for p in parts], 1)
    return np.concatenate([mean * root, spread * root], 1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, row index, product) of each query's k best rows in a block, ties to the smaller id, never itself."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    coarse, fine = (segment_statistics(rows, r) for r in RESOLUTIONS)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for lo in range(0, len(queries), 256):  # bounds the size of the tables below
        q = queries[lo : lo + 256]
        bounds = segment_statistics(q, RESOLUTIONS[0]) @ coarse.T
        q_fine = segment_statistics(q, RESOLUTIONS[1])
        first = min(len(ids), 2 * k + 1)
        likely = np.argpartition(-bounds, first - 1, axis=1)[:, :first]
        for j in range(len(q)):
            here = likely[j][ids[likely[j]] != query_ids[lo + j]]
            sure = rows[here] @ q[j]
            least = np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) >= k else -np.inf
            slack = 1e-9 * (abs(least) + 1) if np.isfinite(least) else 0.0  # for rounding of the bounds
            left = np.flatnonzero(bounds[j] >= least - slack)
            left = left[fine[left] @ q_fine[j] >= least - slack]
            left = left[ids[left] != query_ids[lo + j]]
            exact = rows[left] @ q[j]
            best = np.argsort(-exact, kind="stable")[:k]  # rows are in id order, so ties are too
            found.append((np.full(len(best), lo + j), order[left[best]], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3


def nearest(df: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, id, score) of the k rows with the highest inner product for each query row.

    `vector` is an array of whole numbers as doubles (products must stay below 2^53
    to be exact).  Queries are compared with every row but themselves, ties go to the
    smaller id, and queries with fewer than k others get them all.  Rows whose vector
    or id is null, or whose vector has a null or non-finite component, take no part;
    vectors of different lengths are not compared; repeated ids compete separately.

    Query blocks meet row blocks once each, so no task holds more than one of either,
    and only each pair of blocks' best k go on.
    """
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col(id).isNotNull() & F.col(vector).isNotNull() & good).select(
        F.col(id).cast("long").alias("id"), F.col(vector).alias("v"), F.size(vector).alias("width"), is_query.alias("asks")
    )
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = max(1, -(-n // ROWS_A_BLOCK)), max(1, -(-asking // QUERIES_A_BLOCK))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    data = rows.select("id", "v", "width", block(row_blocks).alias("r"), every(query_blocks).alias("q"))
    asks = rows.where("asks").select("id", "v", "width", block(query_blocks).alias("q"), every(row_blocks).alias("r"))

    def met(queries: pa.Table, table: pa.Table) -> pa.Table:
        if not len(queries) or not len(table):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1) if t["width"][0].as_py() else np.zeros((len(t), 1))
        q_ids, ids = queries["id"].to_numpy(), table["id"].to_numpy()
        a, b, score = best_in_block(matrix(queries), q_ids, matrix(table), ids, k)
        return pa.table({"query_id": q_ids[a], "id": ids[b], "score": score.astype(np.int64)})

    keys = ("width", "q", "r")
    best = asks.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(met, "query_id long, id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
