"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on everything the one before
it kept, and returns the columns of ``docs``; the last returns packed pieces.
``sf_dir`` is the folder of tables that holds ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnview.llm import decontaminate, packing, quality, repeated_bytes, simhash
from learnview.llm.queries import END_ID, WORD_VOCABULARY
from learnview.llm.tokens import tokenizer_json
from learnview.session import run_folder
from learnview.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality.only_good(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, size=3, bits=2)
    copies = groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cut = repeated_bytes.remove_repeats(docs, 50).where("trim(text) != ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontaminate.without_contaminated(docs, benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_json(WORD_VOCABULARY), END_ID, 4096)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
