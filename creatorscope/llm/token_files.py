"""Document lengths in flat token files that have no index.

A token file is a run of fixed-width little-endian ids in which each document
ends with a separator id. The files may be larger than any task's memory, and
may lie in a store that only Spark reads:

1. **Ranges.** Spark's text source cuts files into byte ranges, at a given byte
   instead of line ends. With a byte that the separator lacks, no separator is
   ever cut. Each task puts its range together again, a block at a time, and finds
   the separator's bytes by one vectorised comparison.
2. **Stitching.** Where a block begins follows from the sizes of the blocks
   before it, which also tells whole ids from the bytes of two neighbours. A prefix
   scan over the blocks' summaries then carries the last separator and the number of
   documents into the next block, so a document may span any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorscope import session

#: Bytes that a task scans at a time.
BLOCK_BYTES = 1 << 22
#: Bytes that the text source drops from the start of a file if they are these.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_KEY = ["path", "range", "block"]


def _scan(separator: bytes, cut: bytes, size: int):
    """Task side: the size of each block, and where in it the separator's bytes are."""

    def summary(key: tuple, block: int, data: bytes) -> pa.RecordBatch:
        values = np.frombuffer(data, np.uint8)
        places = np.flatnonzero(values[: max(0, len(values) - len(separator) + 1)] == separator[0])
        for i, byte in enumerate(separator[1:], 1):
            places = places[values[places + i] == byte]
        path, start, file_size = key
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        row = [path, start, block, file_size, len(data), places]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], [*_KEY, "file_size", "bytes", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block, held, total = None, 0, [], 0
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("path", "range", "file_size")), strict=True)
            for new, piece in zip(keys, batch.column("piece").to_pylist(), strict=True):
                if held and (new != key or total >= size):
                    yield summary(key, block, cut.join([*held, b""]))
                    block, held, total = block + 1, [], 0
                if new != key:
                    key, block = new, 0
                held.append(piece)
                total += len(piece) + 1
        if held:
            yield summary(key, block, cut.join([*held, b""]))

    return run


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, size: int = BLOCK_BYTES) -> DataFrame:
    """Document lengths of every token file in a folder.

    Returns ``path``, ``document`` (from 0, in file order), ``start`` (its
    first token), ``n_tokens`` without the separator, and ``ended``, which is
    false for tokens after a file's last separator. Two separators in a row
    enclose an empty document. A last byte that fills no token is ignored, and
    an empty file has no documents.
    """
    wanted = separator.to_bytes(width, "little")
    cut = next(bytes([b]) for b in range(10, 128) if b not in wanted)
    pieces = spark.read.option("lineSep", cut.decode()).text(folder)
    about = [F.col(f"_metadata.{column}").alias(name) for column, name in (("file_path", "path"), ("file_block_start", "range"), ("file_size", "file_size"))]
    schema = "path string, range long, block long, file_size long, bytes long, places array<long>"
    scanned = session.materialise(pieces.select(F.col("value").cast("binary").alias("piece"), *about).mapInArrow(_scan(wanted, cut, size), schema), "blocks")

    in_file = Window.partitionBy("path")
    before = in_file.orderBy("range", "block").rowsBetween(Window.unboundedPreceding, -1)
    # The end of a file is read like a cut; more than that is missing only if the file began with a byte order mark.
    dropped = F.when(F.sum("bytes").over(in_file) < F.col("file_size"), len(BYTE_ORDER_MARK)).otherwise(0)
    offsets = scanned.select(*_KEY, (F.coalesce(F.sum("bytes").over(before), F.lit(0)) + dropped).alias("offset"))
    whole = lambda x: (x + F.col("offset")) % width == 0
    ends = F.transform(F.filter("places", whole), lambda x: ((x + F.col("offset")) / width).cast("long"))
    placed = scanned.join(offsets, _KEY).select(*_KEY, F.floor(F.col("file_size") / width).alias("stop"), ends.alias("ends"))
    placed = session.materialise(placed, "separators")

    found = placed.select(*_KEY, F.array_max("ends").alias("end"), F.size("ends").alias("n"))
    carried = found.select(
        *_KEY,
        F.coalesce(F.max("end").over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.lead("block").over(in_file.orderBy("range", "block")).isNull().alias("final"),
    )
    blocks = placed.join(carried, _KEY)
    open_end = F.col("final") & (F.coalesce(F.array_max("ends"), F.col("last")) < F.col("stop") - 1)
    ends = F.when(open_end, F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    starts = F.concat(F.array(F.col("last") + 1), F.transform("ends", lambda x: x + 1))
    rows = blocks.select("path", "documents", "stop", F.posexplode(F.arrays_zip(ends.alias("end"), F.slice(starts, 1, F.size(ends)).alias("start"))))
    return rows.select(
        "path",
        (F.col("documents") + F.col("pos")).alias("document"),
        F.col("col.start").alias("start"),
        (F.col("col.end") - F.col("col.start")).alias("n_tokens"),
        (F.col("col.end") < F.col("stop")).alias("ended"),
    )
