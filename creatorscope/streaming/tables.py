"""Tables that micro-batches and incremental runs merge into.

Without a transactional table format on the classpath, two small layouts
give atomic, idempotent commits on any Hadoop-compatible file system:

- :class:`KeyedTable` holds one row per key. Rows are hashed into
  buckets, whose number is set when the table is made; a merge rewrites only the buckets a batch touches, into
  a folder named after the batch, and then publishes a manifest that maps
  every bucket to its current folder. Readers follow the newest manifest,
  so a half-written batch is never visible, and replaying a batch id
  rewrites the same folder and manifest.
- :class:`RunTable` is append-only: each run or batch writes its own folder
  and then a commit marker; readers take the folders with a marker.

With Delta Lake or Iceberg available, ``MERGE INTO`` replaces both.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorscope.operators.latest import latest_per_key

BUCKET = "kt_bucket"


class FileSystem:
    """Small wrapper over the Hadoop ``FileSystem`` of a path."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_dir(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs.getFileStatus(self._p(path)).isDirectory())

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._p(path))]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_atomically(self, path: str, text: str) -> None:
        """Write to a temporary name, then rename over ``path``."""
        tmp = f"{path}.tmp"
        out = self._fs.create(self._p(tmp), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if self.exists(path):
            self._fs.delete(self._p(path), False)
        self._fs.rename(self._p(tmp), self._p(path))


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class KeyedTable:
    """A Parquet table with one row per key, merged batch by batch.

    ``combine`` reduces the union of current and incoming rows to one row
    per key; the default keeps the greatest row by ``order`` (then by the
    other columns), which makes every merge order- and replay-independent.

    The first commit fixes the number of ``buckets`` (by default one per
    shuffle partition); later merges take it from the manifest. Large buckets
    are written by several tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: list[str],
        schema: T.StructType,
        order: list[str] | None = None,
        buckets: int | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.order = order or []
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.combine = combine or (lambda df: latest_per_key(df, self.keys, self.order, self.schema.fieldNames()))
        self.fs = FileSystem(spark, self.root)

    # manifests ---------------------------------------------------------

    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def _manifest_name(self, batch_id: int) -> str:
        return f"{batch_id:020d}.json"

    def committed_batches(self) -> list[int]:
        return sorted(int(n[:-5]) for n in self.fs.list_names(self._manifest_dir()) if n.endswith(".json"))

    def manifest(self, before: int | None = None) -> dict[str, str]:
        """Bucket → folder map of the newest commit (older than ``before`` if given).

        Also takes over that commit's number of buckets.
        """
        ids = [b for b in self.committed_batches() if before is None or b < before]
        if not ids:
            return {}
        found = json.loads(self.fs.read_text(f"{self._manifest_dir()}/{self._manifest_name(ids[-1])}"))
        self.buckets = found["bucket_count"]
        return found["buckets"]

    # reading -----------------------------------------------------------

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return _empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The table as of its newest commit."""
        m = self.manifest()
        return self._read_paths([f"{self.root}/{m[b]}" for b in sorted(m, key=int)])

    # merging -----------------------------------------------------------

    def bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge ``batch`` as commit ``batch_id``; a committed id is skipped."""
        if batch_id in self.committed_batches():
            return
        current = self.manifest(before=batch_id)
        incoming = batch.select(*self.schema.fieldNames()).withColumn(BUCKET, self.bucket_of())
        incoming = incoming.persist()
        try:
            touched = sorted(r[0] for r in incoming.select(BUCKET).distinct().collect())
            if touched:
                old_paths = [f"{self.root}/{current[str(b)]}" for b in touched if str(b) in current]
                old = self._read_paths(old_paths).withColumn(BUCKET, self.bucket_of())
                merged = self.combine(old.unionByName(incoming).drop(BUCKET)).withColumn(BUCKET, self.bucket_of())
                out = f"{self.root}/data/batch={batch_id}"
                merged.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(out)
                for b in touched:
                    current[str(b)] = f"data/batch={batch_id}/{BUCKET}={b}"
            self.fs.write_text_atomically(
                f"{self._manifest_dir()}/{self._manifest_name(batch_id)}",
                json.dumps({"batch_id": batch_id, "bucket_count": self.buckets, "buckets": current}),
            )
        finally:
            incoming.unpersist()


class RunTable:
    """Append-only Parquet parts, one folder per run, visible once committed.

    Several named parts may be written by one run; the run's commit marker
    makes all of them visible together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def committed(self) -> list[int]:
        return sorted(int(n) for n in self.fs.list_names(f"{self.root}/_commits") if n.isdigit())

    def next_run(self) -> int:
        done = self.committed()
        return (done[-1] + 1) if done else 0

    def write(self, part: str, df: DataFrame, run_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{part}/run={run_id}")

    def read_run(self, part: str, schema: T.StructType, run_id: int) -> DataFrame:
        """What one run has written, committed or not."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part}/run={run_id}")

    def commit(self, run_id: int) -> None:
        self.fs.write_text_atomically(f"{self.root}/_commits/{run_id}", str(run_id))

    def read(self, part: str, schema: T.StructType) -> DataFrame:
        paths = [f"{self.root}/{part}/run={r}" for r in self.committed()]
        paths = [p for p in paths if self.fs.exists(p)]
        if not paths:
            return _empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)
