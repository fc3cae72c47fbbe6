"""Headered CSV export and import that round-trip text exactly.

Spark's CSV defaults escape quotes with a backslash and, on read, split
fields with doubled quotes or embedded line breaks. These options write
RFC 4180 style (fields with a quote, comma or line break are quoted, inner
quotes doubled), never trim, and read line breaks inside quotes. Only NULL
and the empty string cannot be told apart: an empty field reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, order_by: list[Column] | None = None, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as headered CSV, with no index column.

    ``single_file`` writes one file, sorted by ``order_by``; meant for small
    reports, since one task writes it.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    out.write.mode("overwrite").options(**_COMMON).option("emptyValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV with quoted line breaks; types are inferred when no schema is given.

    A file with quoted line breaks cannot be split, so each file is read by
    one task; keep large intermediate tables in Parquet.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", "true").option("mode", "FAILFAST")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
