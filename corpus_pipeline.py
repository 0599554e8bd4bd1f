"""From raw documents to packed training sequences.

Each stage gets all that the one before it kept, as a Parquet table in the session's shared
folder. ``run(spark, tables_dir)`` applies all of them to the documents table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.decontaminate import find_overlaps
from kosha.llm.line_rules import judge
from kosha.llm.packing import pack
from kosha.llm.similarity_join import similar_components
from kosha.llm.substring_dedup import remove_repeats
from kosha.llm.tables import mark_likely, tokenizer_path, without_ids
from kosha.session import stored


def _with_text(rows: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The input columns again, with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text)}
    return rows.select(*(new[c].alias(c) if c in new else F.col(f"row.{c}").alias(c) for c in columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject poor documents and take page furniture out of the others."""
    return _with_text(judge(docs).where("kept"), "clean_text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of equal rows."""
    groups = similar_components(docs, words=5, percent=80)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id"), "near-duplicates")
    repeated = stored(docs.groupBy("doc_id").count().where("doc_id is not null and count > 1"), "repeated-ids")
    marked = mark_likely(without_ids(docs, copies, "doc_id"), repeated, "doc_id", "_again").withColumn("_again", F.expr("_again and doc_id is not null"))
    once = marked.where("_again").dropDuplicates(["doc_id", "text"])
    return marked.where("not _again").unionByName(once).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    return _with_text(remove_repeats(docs).where("n_removed = 0 or n_removed < n_words"), "kept_text", docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    found = find_overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return without_ids(docs, stored(found.select("doc_id").distinct(), "benchmark-copies"), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the remaining documents' tokens into training sequences."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
