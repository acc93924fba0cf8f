"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps with all their columns; the last one
returns the pieces of the packed sequences. Between stages, documents are written to the shared folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language_id, near_duplicates, surrogates
from ledgerline.llm.queries import pack_documents, surrogate_key
from ledgerline.llm.staging import staged
from ledgerline.session import bound_batches
from ledgerline.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter (null and empty texts among them), which have no language.

    The model learns from the documents' own ``lang`` values. Where none is known, nothing is dropped.
    """
    bound_batches(spark)
    model = language_id.train(docs)
    if not model.languages:
        return docs
    return docs.where(language_id.language(F.col("text"), model)["lang"] != language_id.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word shingles.

    Repeated rows of one document count once. Documents without an id stay, once per text.
    """
    bound_batches(spark)
    removed = near_duplicates.near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("removed_id")).distinct()
    kept = docs.join(removed, docs["doc_id"] == removed["removed_id"], "left_anti")
    nameless = "_text_of_nameless"
    return kept.withColumn(nameless, F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).dropDuplicates(["doc_id", nameless]).drop(nameless)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold at least half of the words of an item of table ``benchmark``."""
    bound_batches(spark)
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    # Texts are told apart by fingerprint, so documents without an id are judged as well.
    leaks = decontamination.leaks(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark)
    leaked = staged(leaks.select(F.col("doc_id").alias("fingerprint")).distinct(), "leaked")
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["fingerprint"], "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by consistent surrogates; every document stays."""
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into windows of 1,024; one row per piece, with its ids."""
    bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to table ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
