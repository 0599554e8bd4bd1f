"""Corpus jobs over the tables of a folder, each a thin use of one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.alignment import align_tokenizers
from kosha.llm.conversation_repair import repair, summarize
from kosha.llm.cotraining import score_quality
from kosha.llm.decontaminate import find_overlaps
from kosha.llm.line_rules import judge
from kosha.llm.markov_model import score_texts
from kosha.llm.packing import pack
from kosha.llm.secret_ledger import BlobLedger
from kosha.llm.similarity_join import similar_components
from kosha.llm.substring_dedup import remove_repeats
from kosha.llm.tables import tokenizer_path
from kosha.llm.token_counts import count_tokens
from kosha.llm.toxicity import score_toxicity
from kosha.llm.warc import read_archives, write_archives
from kosha.session import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(count: int, number: int) -> Column:
    """Whether a document falls into fold ``number`` of ``count``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count == number


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages as WARC files and list what the archives hold for each page."""
    path = run_dir(spark, "warc")
    write_archives(_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).drop("payload")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model of six sevenths of them."""
    return score_texts(_table(spark, tables_dir, "documents"), _fold(7, 2))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and its offending sentences."""
    return score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), _fold(3, 1))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents repeat benchmark items, also with some words replaced."""
    return find_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether the rules keep it."""
    judged = judge(_table(spark, tables_dir, "documents"))
    return judged.select("row.doc_id", *(c for c in judged.columns if c not in ("row", "clean_text")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and from its page data."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), _fold(3, 1))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return pack(_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which are too long for 1024."""
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return similar_components(_table(spark, tables_dir, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 20-word passages that occurred earlier."""
    cut = remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("row.doc_id", "n_words", "n_removed", "kept_sha256")


def secret_scan(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in every document; texts that the ledger knows are not read again.

    ``base_sha256`` is over the password, access key and hex findings alone.
    """
    ledger = BlobLedger(spark, ledger_dir or run_dir(spark, "secret-ledger"))
    docs = _table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = ledger.findings(ledger.scan(docs))
    base = ("assign", "access", "hex")
    is_base = lambda x: x["kind"].isin(*base)
    spans = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(spans(F.filter("findings", is_base)), 256).alias("base_sha256")
    return found.select(F.col("path").alias("doc_id"), *map(count, base), digest, spans("findings").alias("spans"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired text digest of every conversation."""
    return summarize(repair(turns))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens overlap in every document, and how common these pairs are."""
    found = align_tokenizers(_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)
