"""Exchange of many small keyed entries as packed columns.

Hashes of words and shingles outnumber documents by the thousand. Instead of
one Spark row for each, a task sorts its entries by the leading bits of
their key and sends one row per *bucket*, holding the entries as byte
columns. Spark shuffles and groups the buckets; the number of buckets follows
``spark.sql.shuffle.partitions``, so a bucket stays small as data grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Text bytes hashed at a time within a task.
SLICE_BYTES = 1 << 20


def bucket_bits(spark: SparkSession) -> int:
    """Leading key bits that name a bucket: at least one bucket per shuffle partition."""
    return max(4, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice holds about ``size`` bytes of text, or one long text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            low = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, low + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
    # The worker process lives on for other tasks; give back what Arrow keeps for itself.
    pa.default_memory_pool().release_unused()


def binary_runs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each range ``cuts[i]:cuts[i + 1]`` of the rows of ``values``."""
    width = values.dtype.itemsize * int(np.prod(values.shape[1:], dtype=np.int64))
    offsets = (np.asarray(cuts, np.int64) * width).astype(np.int32)
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def by_bucket(keys: np.ndarray, bits: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Pack entries into one row per bucket, keeping their order within it."""
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    cuts = np.r_[heads, len(bucket)]
    arrays = [pa.array(bucket[heads], pa.int32())] + [binary_runs(v[order], cuts) for v in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def unpacked(column: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    """All entries of a packed column, one after another."""
    parts = [np.frombuffer(x.as_py(), dtype=dtype) for chunk in column.chunks for x in chunk if x.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def run_heads(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the (sorted) keys begins, as a mask."""
    out = np.zeros(len(sorted_keys[0]), bool)
    out[:1] = True
    for k in sorted_keys:
        out[1:] |= k[1:] != k[:-1]
    return out
