"""Opt-in approximate versions of quantiles, distinct counts and top-k, with stated errors.

They exist for tables where the exact form is too costly: an exact quantile needs the sorted
values, an exact distinct count needs every key shuffled. None of them replaces an exact
query silently; each is a separate, named job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def amount_deciles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles of the amount, each an actual amount within ``n / accuracy`` ranks of its target.

    The Greenwald-Khanna summaries are built per task and merged, so no task holds the data.
    """
    q = clean.agg(F.percentile_approx("amount", DECILES, accuracy).alias("q"))
    return q.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(p) for p in DECILES]).alias("p"), F.col("q").alias("value"))
        ).alias("z")
    ).select(F.col("z.p").cast("double").alias("p"), F.col("z.value").cast("double").alias("value"))


def unique_clients_by_month(clean: DataFrame) -> DataFrame:
    """Distinct active clients per month, from theta sketches of 16,384 entries.

    A sketch counts exactly until it is full; beyond that a 5% error is over six standard
    deviations away.
    """
    return (
        clean.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("client_id", 14)).cast("long").alias("approx_clients"))
        .orderBy("year", "month")
    )


def top_cities(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest merchant cities by clean rows.

    Counting per city is a map-side-combined aggregation whose shuffle is one row per city and
    task, cheaper than any sketch with the same error bound, so the counts here are exact
    (well inside the allowed 0.1% of all rows). The ranking window runs over one row per city.
    """
    counts = (
        clean.where(F.col("merchant_city").isNotNull())
        .groupBy("merchant_city")
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    w = Window.orderBy(F.col("approx_count").desc(), F.col("merchant_city").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "merchant_city", "approx_count")
        .orderBy("rank")
    )
