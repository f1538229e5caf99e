"""The operators applied to a folder of tables.

Every function takes a session and the folder that holds ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels`` as Parquet, and
works on the whole table.  Vocabulary files are looked up in the folder named by
``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnview.llm import decontaminate, filter_audit, fuzzy_passages, nearest_vectors, packing, quality, repeated_bytes, simhash
from learnview.llm import superminhash, token_counts, token_file, url_rules
from learnview.llm.tokens import tokenizer_json
from learnview.session import run_folder
from learnview.sources.tables import table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
#: Appended to every document of a token table or packed sequence.
END_ID = 2

PAGE_RULES = [
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def token_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(_read(spark, root, "documents"), tokenizer_json(BYTE_VOCABULARY), 512)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return nearest_vectors.nearest_vectors(_read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def token_table(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a token table, read it back and check-sum each document's ids."""
    path = run_folder(spark, "token_table")
    token_file.write_tokens(_read(spark, root, "documents"), tokenizer_json(WORD_VOCABULARY), path, END_ID)
    return token_file.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    return repeated_bytes.repeat_report(_read(spark, root, "documents"), 50)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the matching parts."""
    return decontaminate.contaminated(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids and scores of the documents that the quality classifier accepts."""
    good = quality.good_documents(_read(spark, root, "documents"), _read(spark, root, "labels"))
    return good.select("doc_id", "badness")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(_read(spark, root, "documents"), tokenizer_json(WORD_VOCABULARY), END_ID, 4096)


def fuzzy_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Passages that repeat one of an earlier document, small edits included."""
    return fuzzy_passages.fuzzy_passages(_read(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with the rule that names it and whether it may be used."""
    return url_rules.judge_pages(_read(spark, root, "pages"), [url_rules.parse_rule(r) for r in PAGE_RULES])


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(_read(spark, root, "documents"), size=3, bits=2)
    return found.select("doc_id", simhash.fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove from each source, in every order of the filters."""
    return filter_audit.filter_interactions(_read(spark, root, "documents"), _read(spark, root, "labels"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return superminhash.near_duplicates(_read(spark, root, "documents"), size=4, percent=80)
