"""Cleaning and data-quality audit of the transaction history.

Cleaning keeps the earliest exported row per transaction id (all NULL ids form one id) and
then drops rows without a positive amount. The order matters: an id whose first row is
invalid disappears even when a later row with that id is valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.config import DEFAULT_CONFIG, ReportConfig
from kosha.functions.numeric import count_if
from kosha.sources.schema import ORDER_COLUMN, SOURCE_COLUMNS, TRANSACTION_COLUMNS


def timestamp_literal(ts: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def is_future(date_col: str, as_of: dt.datetime) -> Column:
    """The transaction date (at midnight) lies after ``as_of``."""
    return F.col(date_col).cast("timestamp_ntz") > timestamp_literal(as_of)


def dedup_keep_first(df: DataFrame, key: str | list[str] = "transaction_id", order: str = ORDER_COLUMN) -> DataFrame:
    """Keep the row with the smallest ``order`` per ``key``; NULL keys form one group.

    ``row_number() == 1`` is planned as a two-phase ``WindowGroupLimit``: each map task keeps
    only its first row per key before the shuffle, so a hot key (or the NULL id) sends at most
    one row per task instead of all of its rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def valid_amount(col: str = "amount") -> Column:
    """A usable amount: set and above zero (NaN has already been read as NULL)."""
    return F.coalesce(F.col(col) > 0, F.lit(False))


def clean_transactions(df: DataFrame) -> DataFrame:
    """Deduplicate by transaction id keeping the first exported row, then keep positive amounts."""
    return dedup_keep_first(df).where(valid_amount())


def load_stats(raw: DataFrame) -> DataFrame:
    """Raw rows, source columns (all but the ordering column) and distinct clients."""
    n_cols = len([c for c in raw.columns if c != ORDER_COLUMN])
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.lit(n_cols).cast("int").alias("raw_columns"),
        F.count_distinct("client_id").alias("distinct_clients"),
    )


def distinct_with_null(col: str) -> Column:
    """Distinct values of ``col`` where all NULLs together count as one value."""
    return F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def duplicate_id_count(raw: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows beyond the first per id: rows minus distinct ids, NULL ids as one id."""
    return raw.agg(
        (F.count(F.lit(1)) - F.coalesce(distinct_with_null(key), F.lit(0))).cast("long").alias("duplicate_rows")
    )


def dedup_loss(raw: DataFrame) -> DataFrame:
    """Per source column, how many removed repeats differ there from the row that was kept.

    Repeats that differ nowhere are resends; others may be transactions lost to a reused id.
    """
    columns = [c for c in SOURCE_COLUMNS if c != "transaction_id"]
    kept = dedup_keep_first(raw).select(
        F.col("transaction_id").alias("_id"), F.col(ORDER_COLUMN).alias("_order"), F.struct(*columns).alias("_kept")
    )
    removed = raw.join(kept, F.col("transaction_id").eqNullSafe(F.col("_id"))).where(F.col(ORDER_COLUMN) > F.col("_order"))
    counts = []
    for c in columns:
        differs = ~F.col(c).eqNullSafe(F.col(f"_kept.{c}"))
        counts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count("*").alias("removed_rows"),
                F.count_if(differs).alias("differing_rows"),
                F.count_if(differs & F.col("transaction_id").isNull()).alias("differing_null_ids"),
            )
        )
    return removed.agg(F.array(*counts).alias("c")).select(F.inline("c"))


def null_cells(columns: list[str], where: Column | None = None) -> Column:
    """Number of NULL cells over ``columns`` (optionally only in rows matching ``where``)."""
    total = None
    for c in columns:
        cond = F.col(c).isNull() if where is None else (where & F.col(c).isNull())
        term = count_if(cond)
        total = term if total is None else total + term
    return total


_CHECKS = [
    # (check, action, value column, always shown)
    ("duplicate_ids", "REMOVED", "duplicate_ids", False),
    ("non_positive_amounts", "REMOVED", "non_positive_amounts", False),
    ("null_amounts", "REMOVED", "null_amounts", False),
    ("invalid_credit_scores", "FLAGGED", "invalid_credit_scores", False),
    ("future_dated", "FOUND", "future_dated", False),
    ("null_cells", None, "null_cells", True),
    ("rows_removed", "REMOVED", "rows_removed", True),
    ("rows_remaining", "KEPT", "rows_remaining", True),
]


def audit_counts(raw: DataFrame, config: ReportConfig = DEFAULT_CONFIG, deduped: DataFrame | None = None) -> DataFrame:
    """One row with every count the cleaning step reports.

    A caller that has the deduplicated rows already passes them as ``deduped``.

    The deduplicated rows are aggregated once; the clean-row counts are conditional counts
    over them, so the whole audit costs the dedup shuffle plus one aggregation.
    """
    deduped = dedup_keep_first(raw) if deduped is None else deduped
    ok = valid_amount()
    audited = [c for c in TRANSACTION_COLUMNS if c != ORDER_COLUMN]
    invalid_score = (F.col("credit_score") < config.credit_min) | (F.col("credit_score") > config.credit_max)
    dedup_stats = deduped.agg(
        F.count(F.lit(1)).alias("dedup_rows"),
        count_if(F.col("amount") <= 0).alias("non_positive_amounts"),
        count_if(F.col("amount").isNull()).alias("null_amounts"),
        count_if(ok & invalid_score).alias("invalid_credit_scores"),
        count_if(ok & is_future("date", config.as_of)).alias("future_dated"),
        null_cells(audited, ok).alias("null_cells"),
        count_if(ok).alias("rows_remaining"),
    )
    raw_stats = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    return raw_stats.crossJoin(dedup_stats).select(
        "raw_rows",
        (F.col("raw_rows") - F.col("dedup_rows")).alias("duplicate_ids"),
        "non_positive_amounts",
        "null_amounts",
        "invalid_credit_scores",
        "future_dated",
        "null_cells",
        (F.col("raw_rows") - F.col("rows_remaining")).alias("rows_removed"),
        "rows_remaining",
    )


def quality_report(raw: DataFrame, config: ReportConfig = DEFAULT_CONFIG, deduped: DataFrame | None = None) -> DataFrame:
    """The cleaning findings as ``(position, check, action, row_count)`` rows.

    The first five findings appear only when non-zero; null_cells, rows_removed and
    rows_remaining always do. Findings are reported, never fatal.
    """
    counts = audit_counts(raw, config, deduped)
    shown = []
    for check, _, col, always in _CHECKS:
        shown.append(F.lit(True) if always else (F.col(col) > 0))
    cols = []
    running = F.lit(0)
    for (check, action, col, _), present in zip(_CHECKS, shown):
        running = running + F.when(present, 1).otherwise(0)
        act = (
            F.when(F.col(col) == 0, F.lit("CLEAN")).otherwise(F.lit("NEEDS ATTENTION"))
            if action is None
            else F.lit(action)
        )
        cols.append(
            F.struct(
                running.cast("int").alias("position"),
                F.lit(check).alias("check"),
                act.alias("action"),
                F.col(col).cast("long").alias("row_count"),
                present.alias("present"),
            )
        )
    return (
        counts.select(F.explode(F.array(*cols)).alias("f"))
        .select("f.*")
        .where("present")
        .drop("present")
    )


# Oracle SQL (DuckDB, tables registered as views under their names): the clean rows.
CLEAN_ROWS_SQL = """
WITH raw AS (
  SELECT * REPLACE (
    CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
    CASE WHEN isnan(yearly_income) THEN NULL ELSE yearly_income END AS yearly_income,
    CASE WHEN isnan(total_debt) THEN NULL ELSE total_debt END AS total_debt)
  FROM card_txns
),
dedup AS (
  SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_seq) = 1
),
clean AS (SELECT * FROM dedup WHERE amount > 0)
"""

CLEAN_TRANSACTIONS_SQL = CLEAN_ROWS_SQL + "SELECT * FROM clean"

LOAD_STATS_SQL = """
SELECT count(*) AS raw_rows, CAST(20 AS INTEGER) AS raw_columns,
       count(DISTINCT client_id) AS distinct_clients
FROM card_txns
"""

DUPLICATE_ID_COUNT_SQL = """
SELECT count(*) - count(DISTINCT transaction_id)
       - max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS duplicate_rows
FROM card_txns
"""

_DIFFERENCES = " UNION ALL ".join(
    f"""SELECT '{c}', count(*), count_if(r.{c} IS DISTINCT FROM k.{c}),
  count_if(r.{c} IS DISTINCT FROM k.{c} AND r.transaction_id IS NULL) FROM pairs"""
    for c in SOURCE_COLUMNS
    if c != "transaction_id"
)
DEDUP_LOSS_SQL = (
    CLEAN_ROWS_SQL
    + """, pairs AS (
  SELECT r, k FROM raw r JOIN dedup k ON r.transaction_id IS NOT DISTINCT FROM k.transaction_id AND r.row_seq > k.row_seq
)
"""
    + _DIFFERENCES
)
