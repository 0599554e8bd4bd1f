"""Secret scans that read each distinct text once per rule version.

Every version of a file or document is addressed by the digest of its content (its blob). A
ledger on disk holds what was scanned and found: one row per blob and scan. A new scan reads
only texts with a blob and rule version that are not in the ledger together, and findings are
joined back to every path that holds the blob, whenever it did.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.tables import mark_likely
from kosha.llm.words import chunks
from kosha.session import stored


class Rule(NamedTuple):
    """A kind of secret: a pattern, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """A digest of the definition, so that a changed rule is a new one to the ledger."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


# Kinds of secrets, in the order in which equal starts are listed. Matches of one kind do not
# overlap; a match that is too short still uses up its text.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("platform_token", r"(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]+", 0, 24),
    Rule("url_login", r"://[^\s/:@]{1,200}:[^\s/:@]{3,200}@"),
)

SCANS = "blob string, rules array<string>, findings array<struct<rule:string,start:long,end:long>>"


def _find(rules: list[Rule]):
    """A function that scans texts for ``rules``; positions count code points."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [(r, r.version, re.compile(r.pattern, re.ASCII)) for r in rules]
        versions = [v for _, v, _ in searches]
        for batch in chunks(batches):
            found = [
                [
                    {"rule": version, "start": m.start(), "end": m.end()}
                    for rule, version, search in searches
                    for m in search.finditer(text)
                    if m.end(rule.group) - m.start(rule.group) >= rule.least
                ]
                for text in batch.column("text").to_pylist()
            ]
            finding = pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            columns = [batch.column("blob"), pa.array([versions] * len(found)), pa.array(found, pa.list_(finding))]
            yield pa.record_batch(columns, ["blob", "rules", "findings"])

    return scan


def _rows_of(rows: DataFrame, wanted: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, given the keys of all other rows.

    Two bitmaps of fixed size decide nearly every row where it lies; only rows that both of
    them may hold are shuffled to an exact join.
    """
    marked = mark_likely(mark_likely(rows, wanted, key, "_in").where("_in"), others, key, "_out")
    doubtful = marked.where("_out").join(wanted, key, "left_semi")
    return marked.where("not _out").select(rows.columns).unionByName(doubtful.select(rows.columns))


class BlobLedger:
    """Scans and findings by blob, kept as one table in ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        spark.createDataFrame([], SCANS).write.mode("ignore").parquet(path)

    def scans(self) -> DataFrame:
        return self.spark.read.schema(SCANS).parquet(self.path)

    def scan(self, versions: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """Scan the texts of ``versions`` (``path``, ``text``) that the ledger lacks.

        A null text counts as empty. Rows may repeat, and a path may come with many texts and a
        text with many paths: one row of each blob is read. Results are appended as one write,
        so a scan that is cut short is done again as a whole, and one that is repeated adds
        nothing. An empty table adds nothing.

        Returns the address of each row (``path``, ``blob``), for ``findings``.
        """
        texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
        addresses = stored(texts.select("path", "blob"), "blob-addresses")
        known = self.scans().groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
        missing = F.array_except(F.array(*(F.lit(r.version) for r in rules)), F.coalesce("known", F.array().cast("array<string>")))
        pending = (
            addresses.groupBy("blob").agg(F.min("path").alias("path")).join(known, "blob", "left")
            .select(F.struct("path", "blob").alias("place"), F.array_sort(missing).alias("missing"))
            .where(F.size("missing") > 0)
        )
        pending = stored(pending, "blobs-to-scan")
        places, placed = addresses.select(F.struct("path", "blob").alias("place")), texts.withColumn("place", F.struct("path", "blob"))
        # Blobs differ in what they lack only by the rules added since each was scanned.
        for lacking in [r.missing for r in pending.select("missing").distinct().collect()]:
            wanted = pending.where(F.col("missing") == F.array(*map(F.lit, lacking))).select("place")
            others = places.join(wanted, "place", "left_anti")
            rows = _rows_of(placed, wanted, others, "place").select("blob", "text")
            found = rows.mapInArrow(_find([r for r in rules if r.version in lacking]), SCANS)
            found.write.mode("append").parquet(self.path)
        return addresses

    def findings(self, addresses: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """What ``rules`` found at each address: its columns and ``findings``.

        Findings have ``kind``, ``start`` and ``end`` (exclusive, in code points), by start and
        then in the order of ``rules``. They are empty where nothing was found.
        """
        order = F.array(*(F.lit(r.version) for r in rules))
        kinds = F.array(*(F.lit(r.kind) for r in rules))
        hits = (
            self.scans().where(F.size("findings") > 0)
            .select("blob", F.inline("findings"))
            .where(F.col("rule").isin([r.version for r in rules]))
            .groupBy("blob")
            .agg(F.array_sort(F.collect_set(F.struct("start", F.array_position(order, F.col("rule")).cast("int").alias("nth"), "end"))).alias("hits"))
        )
        named = lambda x: F.struct(F.element_at(kinds, x["nth"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
        none = F.array().cast("array<struct<kind:string,start:long,end:long>>")
        return addresses.join(hits, "blob", "left").select(*addresses.columns, F.coalesce(F.transform("hits", named), none).alias("findings"))
