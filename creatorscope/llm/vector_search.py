"""Exact top-k search by inner product with MaxScore bounds.

Vectors are lists of term weights: each dimension is a term, and its postings
are a shard's values in that dimension. A shard knows the greatest
contribution each query term can make. Terms are ordered by that bound; those
whose bounds together cannot lift a candidate over the query's k-th best
score so far are non-essential. The essential terms are scored for all
candidates of the shard. The leading ones, scored in full, raise the k-th best
score, and the other terms are probed only for candidates that are still
competitive. Shards return their best k per query, which are merged.

Queries are packed into blocks and each block meets every shard once, so no
task holds more than one block of queries and one shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries in a block, and candidates scored at a time.
BLOCK_QUERIES = 1024
SHARD_ROWS = 4096


def integer_vectors(rows: DataFrame, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``v``, the components times ``scale`` rounded down.

    Vectors that are null or empty or hold a null or non-finite component are left out.
    """
    as_double = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(vec_id).cast("long").alias("id"), F.transform(as_double, lambda x: F.floor(x * scale).cast("long")).alias("v")
    )


def best_in_shard(query: np.ndarray, query_id: int, shard: np.ndarray, ends: tuple[np.ndarray, np.ndarray], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates for one query; ties to smaller ids.

    ``ends`` are the greatest and least value of each term in the shard.
    """
    bound = np.maximum(query * ends[0], query * ends[1])
    terms = np.argsort(-bound, kind="stable")
    # rest[e]: the most that all terms after the first e can add.
    rest = np.r_[np.cumsum(bound[terms][::-1])[::-1], 0]
    own = ids != query_id
    # The k-th best of a few candidates scored in full is a first threshold.
    some = np.flatnonzero(own)[: 8 * k]
    least = np.partition(shard[some] @ query, -k)[-k] if len(some) >= k else -np.inf
    essential = int(np.argmax(rest < least)) if (rest < least).any() else len(terms)
    others = terms[essential:]
    # Weighing the others 0 costs less than copying the essential terms out of the shard.
    weights = query.copy()
    weights[others] = 0
    partial = shard @ weights
    close = np.flatnonzero((partial + rest[essential] >= least) & own)
    if len(close) > 8 * k:
        # The candidates that lead so far raise the threshold for all that are left.
        leading = close[np.argpartition(partial[close], -8 * k)[-8 * k :]]
        least = max(least, np.partition(shard[leading] @ query, -k)[-k])
        close = close[partial[close] + rest[essential] >= least]
    scores = partial[close] + shard[np.ix_(close, others)] @ query[others]
    top = np.lexsort((ids[close], -scores))[:k]
    return ids[close][top], scores[top]


def _greatest(matrix: np.ndarray) -> float:
    return max(float(matrix.max()), -float(matrix.min()))


def _by_length(vectors: pa.StructArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length."""
    ids, values = pc.struct_field(vectors, "id"), pc.struct_field(vectors, "v")
    lengths = pc.list_value_length(values).to_numpy()
    out = {}
    for n in np.unique(lengths):
        rows = pa.array(np.flatnonzero(lengths == n))
        out[int(n)] = ids.take(rows).to_numpy(), values.take(rows).flatten().to_numpy().reshape(len(rows), n)
    return out


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, shard in zip(batch.column("queries"), batch.column("shard"), strict=True):
                candidates, found = _by_length(shard.values), []
                for n, (query_ids, matrix) in _by_length(queries.values).items():
                    if n in candidates:
                        ids, values = candidates.pop(n)
                        # Floats are multiplied much faster than integers, and hold every sum exactly up to 2 ** 53.
                        number = np.float64 if n * _greatest(matrix) * _greatest(values) < 2**53 else np.int64
                        values = values.astype(number, copy=False)
                        ends = values.max(0), values.min(0)
                        for query_id, query in zip(query_ids, matrix, strict=True):
                            best, scores = best_in_shard(query.astype(number), query_id, values, ends, ids, k)
                            found.append((np.full(len(best), query_id), best, scores.astype(np.int64)))
                if found:
                    columns = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Pack vectors into blocks of about ``size`` rows, dealt out by a hash of their id."""
    n = max(1, -(-rows.count() // size))
    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias("block")).agg(F.collect_list(F.struct("id", "v")).alias(name)), n


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the greatest inner product with each query, itself left out.

    ``vectors`` has ``id`` and ``v`` (integers); ``is_query`` selects the
    queries among them. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. A query meets only vectors of its
    own length. Rows that share an id are one vector's copies and are never
    each other's results; each copy may be returned to other queries.
    """
    queries, n_blocks = _blocks(vectors.where(is_query), BLOCK_QUERIES, "queries")
    shards, n_shards = _blocks(vectors, SHARD_ROWS, "shard")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # Each pair of a block and a shard has a key of its own, so pairs are dealt out over all tasks and travel once.
    tasks, pair = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["block", "part"]
    asked = queries.select("queries", "block", every(n_shards).alias("part")).repartition(tasks, *pair)
    searched = shards.select("shard", F.col("block").alias("part"), every(n_blocks).alias("block")).repartition(tasks, *pair)
    found = searched.join(asked, pair).select("queries", "shard").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
