"""Writing results to files for people and other tools.

CSV cannot hold arrays, structs, maps or bytes, so :func:`csv_ready` turns
nested values into compact JSON text and binary values into lowercase hex.
CSV is written RFC-4180 style (quotes doubled, no trimming) so that every
value, including commas, quotes and line breaks, reads back unchanged, and
null is an empty unquoted field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading: an unquoted empty field is null and a quoted empty field ("") is
# empty text.  The parser reports unquoted empty fields as ``nullValue``, so
# a control character that never occurs in exported text stands in for it.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def csv_ready(df: DataFrame) -> DataFrame:
    """Columns as text: nested values as JSON, binary as lowercase hex, others cast to string."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(c).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.lower(F.hex(c)).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def export_table(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite") -> str:
    """Write ``df`` to ``path`` as ``csv``, ``parquet`` or ``json``; returns ``path``.

    The write is one Spark job; its output appears atomically when the job
    commits, and ``overwrite`` makes a rerun replace rather than add.
    """
    if fmt == "csv":
        csv_ready(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        df.write.mode(mode).parquet(path)
    elif fmt == "json":
        df.write.mode(mode).json(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")
    return path


def read_csv_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV export back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
