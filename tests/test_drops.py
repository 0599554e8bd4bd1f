"""Drop merges: the result does not depend on how drops are cut into batches or replayed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import normalised
from kosha.plans import jobs
from kosha.sources import tables


def test_drop_table_as_a_folder_of_shuffled_files(spark, sf_small, scratch):
    tables.history(spark, sf_small).write.parquet(os.path.join(scratch, "card_txns.parquet"))
    drops = tables.drops(spark, sf_small)
    drops.repartition(4, F.xxhash64("row_seq")).write.parquet(os.path.join(scratch, "txn_daily_drop.parquet"))
    for job in (jobs.stream_dedup_drops, jobs.stream_monthly_trend, jobs.stream_stressed_clients, jobs.drop_quality_audit):
        folder, file = job(spark, scratch).collect(), job(spark, sf_small).collect()
        assert folder and normalised(folder) == normalised(file)


def merged_rows(df):
    return normalised(df.select(sorted(df.columns)).collect())
