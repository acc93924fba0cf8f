"""Ready-to-run jobs ``job(spark, tables_dir) -> DataFrame`` over the document and page tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat, decontamination, language_id, merkle, near_duplicates, packing, periodic_runs, quality, repeated_text, surrogates, tokens, toxicity,
    url_rules, warc,
)
from ledgerline.llm.staging import staged
from ledgerline.llm.training import held_out
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import table_path

# Rules of the page filter: host, path, verdict.
PAGE_RULES = [
    ("com", "/", url_rules.ALLOW),
    ("example.com", "/en/", url_rules.BLOCK),
    ("www.example.com", "/en/", url_rules.ALLOW),
    ("net", "/es/", url_rules.BLOCK),
    ("net", "/fr/", url_rules.BLOCK),
]

# Session setting with the secret key of the surrogates.
SURROGATE_KEY_CONF = "ledgerline.surrogate.key"


def surrogate_key(spark: SparkSession) -> str:
    """The secret key under which this session replaces personal data.

    Whoever knows the key can test guesses against the surrogates. Where none is set, a cluster session draws a random
    one and keeps it, so its jobs agree with each other; surrogates that agree across sessions need a set key. A local
    session takes a fixed one, for trials.
    """
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        key = "trial" if spark.sparkContext.master.startswith("local") else secrets.token_hex(32)
        spark.conf.set(SURROGATE_KEY_CONF, key)
    return key


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; the documents of the held-out fold are never learnt from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_id.language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base rules and the boosted trees keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    forest = quality.train(docs, _table(spark, tables_dir, "labels"))
    found = docs.select("doc_id", quality.judged(F.col("text"), forest).alias("q"))
    failed = quality.base_failed(F.col("q.n_words"), F.col("q.n_repeat_words"))
    return found.select("doc_id", *(f"q.{name}" for name in quality.COUNTS[:5]), failed.alias("base_failed"),
                        (~failed & (F.col("q.good") >= quality.KEEP_FROM)).alias("kept"), F.col("q.good").alias("good"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document with its toxic passages; the held-out fold is never learnt from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity.toxic_passages(F.col("text"), toxicity.train(docs, labels)).alias("t"))
    return found.select("doc_id", "held_out", "t.score", (F.col("t.score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"), "t.passages")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles; the first of each group is kept."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item's words, in passages of five words or more."""
    return decontamination.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents packed into windows of 1,024 tokens, each document closed by id 0.

    ``tokenizer_dir`` holds the vocabulary ``byte_bpe_50k.tiktoken`` and the tokenizer ``byte_bpe_50k.json``; by default TOKENIZER_DIR names it.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(docs, lambda: tokens.encoder(ranks).encode)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the longest of PAGE_RULES that fits its URL; allowed where none does."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from the WARC files that the job writes to the shared folder."""
    folder = fresh_dir(spark, "llm/archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data in their texts replaced by consistent surrogates."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def documents_without_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that documents with smaller ids hold."""
    found = repeated_text.remove_repeated_text(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def proven_documents(docs: DataFrame) -> DataFrame:
    """Every document with its digests in the dataset's manifest, and whether it still is what the manifest recorded.

    ``docs`` has the columns of documents as recorded, and ``received_n_chars``, the length that came with the text later.
    """
    leaf = lambda length: merkle.digest(*(F.col(name) for name in ("doc_id", "source", "lang", length, "text")))
    proofs = merkle.prove(docs.select("doc_id", "lang", leaf("n_chars").alias("leaf"), leaf("received_n_chars").alias("received")))
    return proofs.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("path")).alias("proof_sha256"), "folded_root", "verified")


def document_runs(docs: DataFrame) -> DataFrame:
    """How often each document (``doc_id``, ``text``) goes round in circles, its longest such run, and digests of all runs and of the rest."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("r"))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.array_join(F.transform("r.runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    known = found.select("doc_id", F.size("r.runs").cast("long").alias("n_runs"), periodic_runs.longest(F.col("r.runs")).alias("top"),
                         F.sha2(lines, 256).alias("runs_sha256"), F.sha2("r.collapsed", 256).alias("collapsed_sha256"))
    return known.select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                        F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Sizes and digests of all conversations, read back from the training text that their events were formatted to."""
    written = staged(chat.render(chat.final_messages(events)), "conversations")
    read = written.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                          chat.learnt_text(F.col("formatted"), F.col("loss")).alias("learnt"), F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
