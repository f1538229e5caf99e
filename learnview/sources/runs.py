"""Tables made of runs that appear whole or not at all.

A run is written to a hidden folder and renamed once its Spark job has
committed.  Readers therefore never see half a run, a job that stopped leaves
nothing behind that counts, and nothing already published is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RUN = "run"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it names it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return files.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def runs(spark: SparkSession, table: str, name: str = RUN) -> list[int]:
    """Numbers of the published runs of ``table``, ascending."""
    files, where = _file_system(spark, table)
    if not files.exists(where):
        return []
    folders = [status.getPath().getName() for status in files.listStatus(where)]
    return sorted(int(f.removeprefix(f"{name}=")) for f in folders if f.startswith(f"{name}="))


def publish(df: DataFrame, table: str, number: int | None = None, partition_by: list[str] = (), name: str = RUN) -> int:
    """Write ``df`` as run ``number`` of ``table``, by default the next; return the number.

    A run that is already there stays as it is, so a batch repeated after a
    restart is not added twice.  One writer at a time is assumed.
    """
    spark = df.sparkSession
    done = runs(spark, table, name)
    number = (done[-1] + 1 if done else 0) if number is None else number
    if number in done:
        return number
    hidden = f"{table}/_new-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(hidden)
    files, source = _file_system(spark, hidden)
    if not files.rename(source, _file_system(spark, f"{table}/{name}={number}")[1]):
        raise OSError(f"could not publish {table}/{name}={number}")
    return number
