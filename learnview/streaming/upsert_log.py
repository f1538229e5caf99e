"""A keyed output table maintained by streaming micro-batches.

Each micro-batch writes the rows whose values changed (the ``update`` output
of a stateful aggregation) into its own ``batch_id=<n>`` folder.  A folder
appears only when its batch is complete, and a batch replayed after a restart
leaves the one that is there.  Readers take, per key, the row of the newest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnview.sources.runs import publish, runs

BATCH = "batch_id"


def batch_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<table>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, table, batch_id, name=BATCH)

    return write


def read_latest(
    spark: SparkSession, table: str, schema: T.StructType, keys: list[str]
) -> DataFrame:
    """Current contents: for each key, the values written by the newest batch."""
    values = [f.name for f in schema.fields if f.name not in keys]
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType(), True)])
    if not runs(spark, table, BATCH):  # no batch has finished yet
        return spark.createDataFrame([], schema)
    log = spark.read.schema(full).parquet(table)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
