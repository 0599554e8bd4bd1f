"""Readers for the transaction tables with a declared, validated schema.

A missing column fails the read with a clear error; extra columns pass through unchanged;
columns of another type are cast to the declared one; floating NaN becomes NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kosha.sources.schema import (
    DROP_SCHEMA,
    FLOAT_COLUMNS,
    LANDING_LINE_SCHEMA,
    TRANSACTION_SCHEMA,
)

HISTORY_TABLE = "card_txns"
DROP_TABLE = "txn_daily_drop"
LANDING_TABLE = "txn_landing_lines"


class SchemaError(ValueError):
    """The input lacks a declared column."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: StructType, what: str = "input") -> DataFrame:
    """Check declared columns, cast them to their declared types, keep extras at the end."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{what} lacks declared column(s): {', '.join(missing)}")
    declared = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        if f.name in FLOAT_COLUMNS:
            c = F.nanvl(c, F.lit(None).cast("double"))
        declared.append(c.alias(f.name))
    names = set(schema.fieldNames())
    extras = [F.col(c) for c in df.columns if c not in names]
    return df.select(*declared, *extras)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The transaction history (Parquet), conformed to ``TRANSACTION_SCHEMA``."""
    return conform(spark.read.parquet(path), TRANSACTION_SCHEMA, path)


def read_drops(spark: SparkSession, path: str) -> DataFrame:
    """Daily drop files (Parquet), conformed to ``DROP_SCHEMA``."""
    return conform(spark.read.parquet(path), DROP_SCHEMA, path)


def read_landing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of landed CSV files."""
    return conform(spark.read.parquet(path), LANDING_LINE_SCHEMA, path)


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(tables_dir, HISTORY_TABLE))


def drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_drops(spark, table_path(tables_dir, DROP_TABLE))


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_lines(spark, table_path(tables_dir, LANDING_TABLE))
