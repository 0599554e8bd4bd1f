"""Per-client views: the first known profile and the attributes that change between rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.functions.rollups import first_non_null
from kosha.operators.quality import CLEAN_ROWS_SQL

PROFILE_ATTRIBUTES = ["current_age", "gender", "yearly_income", "total_debt", "credit_score", "num_credit_cards"]


def client_first_profile(clean: DataFrame) -> DataFrame:
    """One row per client: each attribute's first non-null value in export order."""
    return (
        clean.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            *[first_non_null(c).alias(c) for c in PROFILE_ATTRIBUTES],
            first_non_null("merchant_city").alias("city"),
            F.count(F.lit(1)).alias("txn_rows"),
        )
    )


def client_attribute_conflicts(clean: DataFrame) -> DataFrame:
    """(client, attribute) pairs where the client's rows hold more than one non-null value.

    The attributes are stacked as text so one aggregation covers all six; distinct counting
    is split into a (client, attribute, value) pre-aggregation and a count, both combined
    map-side, so a client holding a large share of rows is no hot spot.
    """
    stacked = clean.where(F.col("client_id").isNotNull()).select(
        "client_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value"))
                    for c in PROFILE_ATTRIBUTES
                ]
            )
        ).alias("a"),
    )
    values = stacked.where(F.col("a.value").isNotNull()).select(
        "client_id", F.col("a.attribute").alias("attribute"), F.col("a.value").alias("value")
    )
    return (
        values.groupBy("client_id", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("client_id", "attribute")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
    )


# Oracle SQL (DuckDB): first known profile per client over the clean rows.
CLIENT_FIRST_PROFILE_SQL = CLEAN_ROWS_SQL + (
    "SELECT client_id, "
    + ", ".join(f"arg_min({c}, row_seq) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in PROFILE_ATTRIBUTES)
    + ", arg_min(merchant_city, row_seq) FILTER (WHERE merchant_city IS NOT NULL) AS city"
    + ", count(*) AS txn_rows FROM clean WHERE client_id IS NOT NULL GROUP BY client_id"
)


# Zero-width characters, which are invisible in a city's name.
_INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff"


def spelling_key(city: str) -> Column:
    """A city's name without invisible characters and with single spaces."""
    return F.trim(F.regexp_replace(F.translate(city, _INVISIBLE, ""), r"(?U)\s+", " "))


def city_spellings(clean: DataFrame) -> DataFrame:
    """Each spelling of a city with the commonest one that differs only in case or spacing.

    Rows are counted per spelling first, so the ranking sees one row per spelling.
    """
    counts = clean.where("merchant_city is not null").groupBy("merchant_city").agg(F.count("*").alias("row_count"))
    key = F.lower(F.upper(spelling_key("merchant_city")))
    commonest = Window.partitionBy(key).orderBy(F.desc("row_count"), "merchant_city")
    return counts.select("merchant_city", F.first("merchant_city").over(commonest).alias("canonical_city"), "row_count")


CITY_SPELLINGS_SQL = (
    CLEAN_ROWS_SQL
    + r"""
, spellings AS (
  SELECT merchant_city, count(*) AS row_count,
    lower(trim(regexp_replace(regexp_replace(merchant_city, '[\x{200B}-\x{200D}\x{2060}\x{FEFF}]', '', 'g'), '[\s\pZ]+', ' ', 'g'))) AS key
  FROM clean WHERE merchant_city IS NOT NULL GROUP BY merchant_city
)
SELECT merchant_city, first_value(merchant_city) OVER (PARTITION BY key ORDER BY row_count DESC, merchant_city), row_count
FROM spellings
"""
)
