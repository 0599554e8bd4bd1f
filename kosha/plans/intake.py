"""The report over all feeds together: history, daily drops and landed files.

Rows keep one order of intake across the feeds, so the first row of a transaction id wins
wherever it came from. Every raw row is then accounted for by feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kosha.config import DEFAULT_CONFIG, ReportConfig
from kosha.functions.numeric import count_if, decimal_sum
from kosha.operators.quality import dedup_keep_first, valid_amount
from kosha.plans.daily_report import run_daily_report
from kosha.session import stored
from kosha.sources.landing import LandingLoader
from kosha.sources.schema import TRANSACTION_COLUMNS

FEEDS = ("history", "drops", "landing")


def all_feeds(history: DataFrame, drops: DataFrame, landed: DataFrame) -> DataFrame:
    """Typed rows of the three feeds with their ``source``, numbered in order of intake.

    Drops already continue the numbering of the history. Landed rows follow, by file name and
    line; the running total behind their numbers is over one row per file.
    """
    last = history.select("row_seq").union(drops.select("row_seq")).agg(F.max("row_seq")).first()[0] or 0
    before = F.sum("lines").over(Window.orderBy("file_name")) - F.col("lines")
    files = landed.groupBy("file_name").agg(F.max("line_no").alias("lines")).select("file_name", before.alias("_before"))
    numbered = landed.join(files, "file_name").withColumns(
        {"row_seq": F.lit(last) + F.col("_before") + F.col("line_no"), "loaded_at": F.lit(None).cast("timestamp_ntz")}
    )
    first, *others = (
        df.select(*TRANSACTION_COLUMNS, F.lit(feed).alias("source")) for feed, df in zip(FEEDS, (history, drops, numbered))
    )
    for df in others:
        first = first.unionByName(df)
    return first


def reconcile(rows: DataFrame, deduped: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per feed, where its raw rows went: quarantine, repeated ids, invalid amounts or clean rows."""
    ok = valid_amount()
    typed = rows.groupBy("source").agg(F.count(F.lit(1)).alias("typed"))
    firsts = deduped.groupBy("source").agg(
        F.count(F.lit(1)).alias("firsts"),
        count_if(ok).alias("clean_rows"),
        decimal_sum(F.when(ok, F.col("amount")), 6).cast("double").alias("clean_value"),
    )
    bad = quarantined.agg(F.count(F.lit(1)).alias("quarantined_rows")).withColumn("source", F.lit("landing"))
    feeds = rows.sparkSession.createDataFrame([(f,) for f in FEEDS], "source string")
    joined = feeds.join(typed, "source", "left").join(firsts, "source", "left").join(bad, "source", "left").na.fill(0)
    return joined.select(
        "source",
        (F.col("typed") + F.col("quarantined_rows")).alias("raw_rows"),
        "quarantined_rows",
        (F.col("typed") - F.col("firsts")).alias("repeated_ids"),
        (F.col("firsts") - F.col("clean_rows")).alias("invalid_amounts"),
        "clean_rows",
        "clean_value",
    )


def run_full_intake(
    spark: SparkSession,
    history: DataFrame,
    drops: DataFrame,
    landing_lines: DataFrame,
    out_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load landed files, publish the eleven report tables over all feeds, and reconcile them.

    Landed rows, their quarantine and manifest are kept under ``<out_dir>/landing``, so a
    repeated run loads no file twice.
    """
    loader = LandingLoader(spark, os.path.join(out_dir, "landing"))
    loader.load(landing_lines)
    rows = all_feeds(history, drops, loader.rows())
    deduped = stored(dedup_keep_first(rows), "first-rows")
    run_daily_report(spark, rows.drop("source"), out_dir, config, deduped)
    return reconcile(rows, deduped, loader.quarantine())
