"""Declared schemas of the transaction tables.

The history is denormalised: every transaction row repeats the client's profile as it stood
when exported. ``row_seq`` is the export order; it decides which duplicate survives and what
"first known value" means, so it is required and never NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDER_COLUMN = "row_seq"
LOAD_TIME_COLUMN = "loaded_at"

# The 19 columns a source file carries, in the history's column order.
SOURCE_FIELDS = [
    StructField("transaction_id", LongType()),
    StructField("client_id", LongType()),
    StructField("card_id", LongType()),
    StructField("date", DateType()),
    StructField("amount", DoubleType()),
    StructField("use_chip", StringType()),
    StructField("merchant_id", LongType()),
    StructField("merchant_city", StringType()),
    StructField("merchant_state", StringType()),
    StructField("pin_code", StringType()),
    StructField("mcc", IntegerType()),
    StructField("channel", StringType()),
    StructField("current_age", IntegerType()),
    StructField("gender", StringType()),
    StructField("yearly_income", DoubleType()),
    StructField("total_debt", DoubleType()),
    StructField("credit_score", IntegerType()),
    StructField("num_credit_cards", IntegerType()),
    StructField("txn_note", StringType()),
]
SOURCE_COLUMNS = [f.name for f in SOURCE_FIELDS]

TRANSACTION_SCHEMA = StructType(
    [StructField(ORDER_COLUMN, LongType(), False)]
    + SOURCE_FIELDS
    + [StructField(LOAD_TIME_COLUMN, TimestampNTZType())]
)
TRANSACTION_COLUMNS = TRANSACTION_SCHEMA.fieldNames()

DROP_SCHEMA = StructType(TRANSACTION_SCHEMA.fields + [StructField("drop_date", DateType(), False)])

LANDING_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("line", StringType(), False),
    ]
)

# Floating columns where a NaN is read as a missing value.
FLOAT_COLUMNS = [f.name for f in SOURCE_FIELDS if isinstance(f.dataType, DoubleType)]

# Numeric source columns that the profile describes (everything numeric but the order column).
NUMERIC_COLUMNS = [
    f.name for f in SOURCE_FIELDS if isinstance(f.dataType, (LongType, IntegerType, DoubleType))
]

# Derived columns appended by the enrichment, in publication order.
DERIVED_FIELDS = [
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("month_name", StringType()),
    StructField("quarter", IntegerType()),
    StructField("day_of_week", StringType()),
    StructField("is_weekend", BooleanType()),
    StructField("age_group", StringType()),
    StructField("income_segment", StringType()),
    StructField("credit_category", StringType()),
    StructField("debt_to_income", DoubleType()),
    StructField("financial_health_score", DoubleType()),
    StructField("health_tier", StringType()),
    StructField("monthly_income", DoubleType()),
    StructField("monthly_debt_emi", DoubleType()),
    StructField("savings_capacity", DoubleType()),
    StructField("savings_segment", StringType()),
    StructField("payment_method", StringType()),
    StructField("txn_anomaly", StringType()),
    StructField("financial_stress_flag", BooleanType()),
]
DERIVED_COLUMNS = [f.name for f in DERIVED_FIELDS]
