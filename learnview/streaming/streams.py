"""Continuously updated traffic and download counts with Structured Streaming.

Each job reads its source folder as a file stream (optionally only file
names matching a glob), keeps running counts in
Spark's checkpointed state store, and upserts the changed counts into a
keyed output table every micro-batch (:mod:`learnview.streaming.upsert_log`).
No watermark is set: rows arriving long after their timestamp still count in
their own day, as the reports require, so state grows with the number of
keys; use the RocksDB state store provider for large key sets.

A restart with the same ``out_dir`` resumes from the checkpoint: completed
batches are not read again and a replayed batch is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from learnview.functions.dates import utc_date
from learnview.functions.urls import path_piece
from learnview.operators.traffic import DETAIL_PIECE, ERROR_PAGE, collection_paths, released_keys, released_page_paths
from learnview.session import checkpoint_root
from learnview.sources.runs import is_folder
from learnview.sources.schemas import DOWNLOADS, PAGE_VIEWS
from learnview.streaming.upsert_log import batch_writer, read_latest

COLLECTION_VIEWS = T.StructType(
    [
        T.StructField("page_path", T.StringType(), True),
        T.StructField("collection", T.StringType(), True),
        T.StructField("views", T.LongType(), True),
    ]
)
DETAIL_PATH_VIEWS = T.StructType(
    [
        T.StructField("page_path", T.StringType(), True),
        T.StructField("lo_cuid", T.StringType(), True),
        T.StructField("views", T.LongType(), True),
    ]
)
DAILY_PATH_VIEWS = T.StructType(
    [
        T.StructField("view_date", T.DateType(), True),
        T.StructField("page_path", T.StringType(), True),
        T.StructField("views", T.LongType(), True),
    ]
)
DOWNLOAD_COUNTS = T.StructType(
    [
        T.StructField("cuid", T.StringType(), True),
        T.StructField("downloads", T.LongType(), True),
        T.StructField("last_download", T.TimestampType(), True),
    ]
)


def file_stream(
    spark: SparkSession, source: str, schema: T.StructType, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parquet files arriving in folder ``source`` (names matching ``glob``) as a stream.

    ``source`` may also be a single file, which is then all there is to read.
    """
    if "*" not in source and not is_folder(spark, source):
        source, _, glob = source.rpartition("/")
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _page_view_stream(spark: SparkSession, source: str, glob: str | None, max_files: int | None) -> DataFrame:
    return file_stream(spark, source, PAGE_VIEWS, glob, max_files)


def _start(agg: DataFrame, out_dir: str, available_now: bool, writer=None) -> StreamingQuery:
    write = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(writer or batch_writer(f"{out_dir}/table"))
    )
    if available_now:
        write = write.trigger(availableNow=True)
    return write.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_collection_views(
    spark: SparkSession, source: str, collections: DataFrame, out_dir: str,
    available_now: bool = True, max_files: int | None = None, glob: str | None = None,
) -> StreamingQuery:
    """Stream views per collection landing page into ``<out_dir>/table``.

    The stream joins the static landing-page table (one row per path) and
    keeps a running count per path.
    """
    views = _page_view_stream(spark, source, glob, max_files).select("page_path")
    joined = views.join(collection_paths(collections), "page_path")
    agg = joined.groupBy("page_path", "collection").agg(F.count(F.lit(1)).alias("views"))
    return _start(agg, out_dir, available_now)


def collection_views_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/table", COLLECTION_VIEWS, ["page_path"])


def start_detail_views(
    spark: SparkSession, source: str, objects_index: DataFrame, out_dir: str,
    available_now: bool = True, max_files: int | None = None, glob: str | None = None,
) -> StreamingQuery:
    """Stream views per released learning object.

    The state holds a running count per candidate detail path; each
    micro-batch admits its changed paths against the released catalogue
    (static, read at start) and upserts ``(page_path, lo_cuid, views)``.
    Readers sum the admitted paths per ``lo_cuid``.
    """
    views = _page_view_stream(spark, source, glob, max_files).select("page_path").where(
        F.lower("page_path").contains("/" + DETAIL_PIECE + "/") & ~F.col("page_path").contains(ERROR_PAGE)
    )
    agg = views.groupBy("page_path").agg(F.count(F.lit(1)).alias("views"))
    table = f"{out_dir}/table"
    released = released_keys(objects_index)
    checkpoint_root(spark)
    released = released._replace(keys=released.keys.checkpoint())

    def write(batch: DataFrame, batch_id: int) -> None:
        admitted = released_page_paths(batch, released)
        keyed = admitted.select("page_path", path_piece("page_path", 3).alias("lo_cuid"), "views").where(
            F.col("lo_cuid").isNotNull()
        )
        batch_writer(table)(keyed, batch_id)

    return _start(agg, out_dir, available_now, write)


def detail_views_table(spark: SparkSession, out_dir: str) -> DataFrame:
    paths = read_latest(spark, f"{out_dir}/table", DETAIL_PATH_VIEWS, ["page_path"])
    return paths.groupBy("lo_cuid").agg(F.sum("views").cast("long").alias("views"))


def start_daily_page_views(
    spark: SparkSession, source: str, out_dir: str, available_now: bool = True, max_files: int | None = None,
    glob: str | None = None,
) -> StreamingQuery:
    """Stream views per (UTC day, page path); late rows count in their own day."""
    views = _page_view_stream(spark, source, glob, max_files)
    agg = views.groupBy(utc_date("ts").alias("view_date"), "page_path").agg(F.count(F.lit(1)).alias("views"))
    return _start(agg, out_dir, available_now)


def daily_page_views_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/table", DAILY_PATH_VIEWS, ["view_date", "page_path"])


def start_download_counts(
    spark: SparkSession, source: str, out_dir: str, available_now: bool = True, max_files: int | None = None,
    glob: str | None = None,
) -> StreamingQuery:
    """Stream downloads per learning-object cuid with the latest download time."""
    rows = file_stream(spark, source, DOWNLOADS, glob, max_files).where(F.col("learningObject.cuid").isNotNull())
    agg = rows.groupBy(F.col("learningObject.cuid").alias("cuid")).agg(
        F.count(F.lit(1)).alias("downloads"), F.max("timestamp").alias("last_download")
    )
    return _start(agg, out_dir, available_now)


def download_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/table", DOWNLOAD_COUNTS, ["cuid"])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, re-raising its failure."""
    _finish(query)
