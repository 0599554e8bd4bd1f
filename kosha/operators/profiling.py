"""Profiling of the raw (uncleaned) history: sizes, types, nulls, distributions, rankings.

These are the numbers behind the exploration charts, computed as aggregates so the charts
can be drawn from a few rows whatever the table size. Values compare exactly: case, spaces
and script make different cities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.functions import formatting as fmt
from kosha.functions.numeric import count_if, exact_mean, rnd
from kosha.functions.quantiles import exact_quantiles
from kosha.functions.sqltext import exact_mean_sql
from kosha.operators.features import payment_method
from kosha.operators.quality import null_cells
from kosha.sources.schema import LOAD_TIME_COLUMN, NUMERIC_COLUMNS, ORDER_COLUMN

# Decimal places of numeric columns, for exact means (integers have none).
_SCALE = {"amount": 2, "yearly_income": 2, "total_debt": 2}

HISTOGRAM_BINS = {"yearly_income": 30, "credit_score": 30, "amount": 30, "total_debt": 30, "current_age": 20}


def _profiled_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c != ORDER_COLUMN]


def _mean(col: str) -> Column:
    return exact_mean(col, _SCALE.get(col, 0))


def dataset_overview(raw: DataFrame) -> DataFrame:
    """Rows, columns (all but the ordering column), date span and distinct clients."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(_profiled_columns(raw))).cast("int").alias("columns"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("client_id").alias("clients"),
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Each column with its type (Spark simple string) and NULL count, in table order."""
    cols = _profiled_columns(raw)
    types = dict(raw.dtypes)
    counts = raw.agg(*[count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"n{i}").cast("long").alias("null_count"),
        )
        for i, c in enumerate(cols)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def source_columns(raw: DataFrame) -> list[str]:
    """Columns a source file carries: all but the ordering and load-time columns."""
    return [c for c in raw.columns if c not in (ORDER_COLUMN, LOAD_TIME_COLUMN)]


def duplicate_row_count(raw: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in every source column (NULLs equal, text exact).

    Grouping on all source columns is exact; the partial aggregation collapses resent rows
    map-side, so only one row per distinct record and task is shuffled.
    """
    cols = source_columns(raw)
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
    )


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in export order (a top-n, not a full sort)."""
    return raw.orderBy(F.col(ORDER_COLUMN).asc()).limit(n)


def describe(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each numeric column."""
    cols = columns or [c for c in NUMERIC_COLUMNS if c in raw.columns]
    q = exact_quantiles(raw, cols, [0.25, 0.5, 0.75])
    # Deviations are taken from the median, since squares of large ids would lose digits.
    middle = {r.column_name: r.value or 0.0 for r in q.where("p = 0.5").collect()}
    moments = raw.agg(
        *[
            F.struct(
                F.count(c).alias("count"),
                _mean(c).alias("mean"),
                F.stddev_samp(F.col(c).cast("double") - middle[c]).alias("std"),
                F.min(c).cast("double").alias("min"),
                F.max(c).cast("double").alias("max"),
            ).alias(c)
            for c in cols
        ]
    )
    stacked = moments.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("m")) for c in cols])).alias("s")
    ).select("s.column_name", "s.m.*")
    quart = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return (
        stacked.join(quart, "column_name", "left")
        .select(
            "column_name",
            F.col("count").cast("long").alias("count"),
            "mean",
            F.when(F.col("count") >= 2, F.col("std")).alias("std"),
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
        .orderBy(order)
    )


def _counted(raw: DataFrame, columns: list[str]) -> DataFrame:
    stacked = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("s")
    ).select("s.*")
    return stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def value_counts(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per exact non-null value of each column, most frequent first."""
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return _counted(raw, columns).orderBy(order, F.col("row_count").desc(), F.col("value").asc())


def top_k_values(raw: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values per column, ties cut by value ascending.

    Counting is a map-side-combined aggregation; the ranking window then runs over one row
    per distinct value, not over the table.
    """
    counts = _counted(raw, columns)
    w = Window.partitionBy("column_name").orderBy(F.col("row_count").desc(), F.col("value").asc())
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("column_name", "rank", "value", "row_count")
        .orderBy(order, "rank")
    )


def age_range(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.min("current_age").alias("min_age"),
        F.max("current_age").alias("max_age"),
        _mean("current_age").alias("avg_age"),
    )


def histograms(raw: DataFrame, bins: dict[str, int] | None = None) -> DataFrame:
    """Equal-width histograms from min to max, bins left-closed and the last one closed.

    A value's bin is the number of inner edges ``lo + i * ((hi - lo) / n)`` at or below it,
    computed from a first guess ``floor((x - lo) / width)`` corrected against the exact edges,
    so edge values land as the edge arithmetic says. A constant column is widened by 0.5 each
    way. Empty bins are listed with a zero count.
    """
    spec = bins or HISTOGRAM_BINS
    cols = list(spec)
    stacked = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("s")
    ).select("s.*").where(F.col("v").isNotNull())
    ranges = stacked.groupBy("column_name").agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    nbins = F.element_at(F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(spec[c]))]), F.col("column_name"))
    ranges = ranges.select(
        "column_name",
        nbins.alias("n"),
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("n"))

    def edge(i: Column) -> Column:
        return F.col("lo") + i * F.col("width")

    # One row per column: the ranges table is as small as the list of columns.
    binned = stacked.join(F.broadcast(ranges), "column_name")
    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / F.col("width")), F.lit(0)), F.col("n") - 1)
    binned = binned.withColumn("g", guess.cast("int"))
    b = (
        F.when((F.col("g") > 0) & (edge(F.col("g")) > F.col("v")), F.col("g") - 1)
        .when((F.col("g") + 1 <= F.col("n") - 1) & (edge(F.col("g") + 1) <= F.col("v")), F.col("g") + 1)
        .otherwise(F.col("g"))
    )
    counts = binned.groupBy("column_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    all_bins = ranges.select(
        "column_name", "lo", "hi", "width", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("bin")
    )
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return (
        all_bins.join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            F.col("bin").cast("int").alias("bin"),
            edge(F.col("bin")).alias("bin_lo"),
            F.when(F.col("bin") == F.col("n") - 1, F.col("hi")).otherwise(edge(F.col("bin") + 1)).alias("bin_hi"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        )
        .orderBy(order, "bin")
    )


def column_means(raw: DataFrame) -> DataFrame:
    return raw.agg(
        _mean("yearly_income").alias("avg_yearly_income"),
        _mean("credit_score").alias("avg_credit_score"),
        _mean("amount").alias("avg_amount"),
        _mean("total_debt").alias("avg_total_debt"),
        _mean("current_age").alias("avg_current_age"),
    )


def category_shares(raw: DataFrame) -> DataFrame:
    """Share of rows per gender and per payment method (labelled by value), to 1 place."""
    stacked = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("gender").alias("column_name"), F.col("gender").alias("value")),
                F.struct(F.lit("payment").alias("column_name"), payment_method().alias("value")),
            )
        ).alias("s")
    ).select("s.*")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    # The window runs over one row per category value.
    total = F.sum("row_count").over(Window.partitionBy("column_name"))
    return counts.select(
        "column_name",
        "value",
        "row_count",
        rnd(F.lit(100.0) * F.col("row_count") / total, 1).alias("pct"),
    ).orderBy("column_name", F.col("row_count").desc(), "value")


def monthly_volume(raw: DataFrame) -> DataFrame:
    """Raw rows, value and mean amount per calendar month, with a ``yyyy-MM`` label."""
    return (
        raw.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum(F.col("amount").cast("decimal(38,2)")).cast("double").alias("total_value"),
            exact_mean("amount", 2).alias("avg_value"),
        )
        .select(
            "year",
            "month",
            F.concat_ws("-", F.col("year").cast("string"), F.lpad(F.col("month").cast("string"), 2, "0")).alias(
                "month_label"
            ),
            "txn_count",
            "total_value",
            "avg_value",
        )
        .orderBy("year", "month")
    )


def city_ranking(raw: DataFrame, measure: str, out_name: str) -> DataFrame:
    """Cities by the mean of ``measure``, beside the unweighted mean of the city means."""
    by_city = raw.where(F.col("merchant_city").isNotNull()).groupBy("merchant_city").agg(
        _mean(measure).alias(out_name)
    )
    # One row per city: the overall mean is taken over that small table.
    overall = by_city.agg(F.avg(out_name).alias("overall"))
    return by_city.crossJoin(F.broadcast(overall)).orderBy(
        F.col(out_name).desc_nulls_last(), F.col("merchant_city").asc()
    )


def card_count_distribution(raw: DataFrame) -> DataFrame:
    return (
        raw.where(F.col("num_credit_cards").isNotNull())
        .groupBy("num_credit_cards")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("num_credit_cards")
    )


def amount_by_payment_method(raw: DataFrame) -> DataFrame:
    """Mean amount of chip/digital against swipe/manual payments, labelled by value."""
    return (
        raw.withColumn("payment_method", payment_method())
        .where(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(exact_mean("amount", 2).alias("avg_amount"))
        .orderBy("payment_method")
    )


EDA_METRICS = [
    "Total Transactions",
    "Unique Clients",
    "Unique Cities",
    "Unique States",
    "Date Range Start",
    "Date Range End",
    "Avg Yearly Income",
    "Avg Credit Score",
    "Avg Transaction Amount",
    "Avg Total Debt",
    "Avg Num Credit Cards",
    "Digital Payment %",
    "Male %",
    "Female %",
    "Null Values",
    "Duplicate Rows",
    "Top City",
    "Top State",
]


def eda_summary(raw: DataFrame) -> DataFrame:
    """The eighteen headline metrics of the profile as ``(position, metric, value)`` text rows."""
    cols = _profiled_columns(raw)
    n = F.count(F.lit(1)).cast("double")

    def share(cond: Column) -> Column:
        return fmt.shortest_decimal_2dp(rnd(F.try_divide(count_if(cond).cast("double"), n) * 100.0, 2))

    def avg2(c: str) -> Column:
        return fmt.shortest_decimal_2dp(rnd(_mean(c), 2))

    main = raw.agg(
        F.count(F.lit(1)).cast("string").alias("m1"),
        F.count_distinct("client_id").cast("string").alias("m2"),
        F.count_distinct("merchant_city").cast("string").alias("m3"),
        F.count_distinct("merchant_state").cast("string").alias("m4"),
        F.date_format(F.min("date"), "yyyy-MM-dd").alias("m5"),
        F.date_format(F.max("date"), "yyyy-MM-dd").alias("m6"),
        avg2("yearly_income").alias("m7"),
        avg2("credit_score").alias("m8"),
        avg2("amount").alias("m9"),
        avg2("total_debt").alias("m10"),
        avg2("num_credit_cards").alias("m11"),
        share(F.col("use_chip") == "Yes").alias("m12"),
        share(F.col("gender") == "Male").alias("m13"),
        share(F.col("gender") == "Female").alias("m14"),
        null_cells(cols).cast("string").alias("m15"),
    )
    dups = duplicate_row_count(raw).select(F.col("duplicate_rows").cast("string").alias("m16"))
    tops = top_k_values(raw, ["merchant_city", "merchant_state"], 1).groupBy().agg(
        F.max(F.when(F.col("column_name") == "merchant_city", F.col("value"))).alias("m17"),
        F.max(F.when(F.col("column_name") == "merchant_state", F.col("value"))).alias("m18"),
    )
    one = main.crossJoin(dups).crossJoin(tops)
    entries = [
        F.struct(F.lit(i).cast("int").alias("position"), F.lit(m).alias("metric"), F.col(f"m{i}").alias("value"))
        for i, m in enumerate(EDA_METRICS, start=1)
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def write_summary_csv(summary: DataFrame, path: str) -> None:
    """One headed CSV file without an index column, replacing the previous one.

    The summary has eighteen rows, so a single output partition is the right size.
    """
    summary.select("metric", "value").coalesce(1).write.mode("overwrite").option("header", True).csv(path)


# Oracle SQL (DuckDB) over the raw table.
_RAW = """
WITH raw AS (
  SELECT * REPLACE (
    CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
    CASE WHEN isnan(yearly_income) THEN NULL ELSE yearly_income END AS yearly_income,
    CASE WHEN isnan(total_debt) THEN NULL ELSE total_debt END AS total_debt)
  FROM card_txns
)
"""

DATASET_OVERVIEW_SQL = (
    _RAW
    + """SELECT count(*) AS rows, CAST(20 AS INTEGER) AS columns, min(date) AS first_date,
  max(date) AS last_date, count(DISTINCT client_id) AS clients FROM raw"""
)

DUPLICATE_ROW_COUNT_SQL = """
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows FROM (
  SELECT count(*) AS n FROM card_txns
  GROUP BY ALL_SOURCE_COLUMNS
)
""".replace(
    "ALL_SOURCE_COLUMNS",
    "transaction_id, client_id, card_id, date, amount, use_chip, merchant_id, merchant_city, "
    "merchant_state, pin_code, mcc, channel, current_age, gender, yearly_income, total_debt, "
    "credit_score, num_credit_cards, txn_note",
)

VALUE_COUNTS_SQL = """
SELECT column_name, value, count(*) AS row_count FROM (
  SELECT 'gender' AS column_name, gender AS value FROM card_txns
  UNION ALL SELECT 'use_chip', use_chip FROM card_txns
) WHERE value IS NOT NULL
GROUP BY 1, 2 ORDER BY column_name, row_count DESC, value
"""

AGE_RANGE_SQL = (
    _RAW + f"SELECT min(current_age) AS min_age, max(current_age) AS max_age, {exact_mean_sql('current_age', 0)} AS avg_age FROM raw"
)

COLUMN_MEANS_SQL = (
    _RAW
    + f"""SELECT {exact_mean_sql('yearly_income', 2)} AS avg_yearly_income,
  {exact_mean_sql('credit_score', 0)} AS avg_credit_score,
  {exact_mean_sql('amount', 2)} AS avg_amount,
  {exact_mean_sql('total_debt', 2)} AS avg_total_debt,
  {exact_mean_sql('current_age', 0)} AS avg_current_age FROM raw"""
)

MONTHLY_VOLUME_SQL = (
    _RAW
    + f"""SELECT year(date) AS year, month(date) AS month, strftime(date, '%Y-%m') AS month_label,
  count(*) AS txn_count, CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total_value,
  {exact_mean_sql('amount', 2)} AS avg_value
FROM raw WHERE date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2"""
)

CARD_COUNT_DISTRIBUTION_SQL = """
SELECT num_credit_cards, count(*) AS row_count FROM card_txns
WHERE num_credit_cards IS NOT NULL GROUP BY 1 ORDER BY 1
"""

AMOUNT_BY_PAYMENT_METHOD_SQL = (
    _RAW
    + f"""SELECT CASE use_chip WHEN 'Yes' THEN 'Chip/Digital' ELSE 'Swipe/Manual' END AS payment_method,
  {exact_mean_sql('amount', 2)} AS avg_amount
FROM raw WHERE use_chip IN ('Yes', 'No') GROUP BY 1 ORDER BY 1"""
)

CITY_CREDIT_RANKING_SQL = (
    _RAW
    + f"""SELECT merchant_city, avg_credit_score, avg(avg_credit_score) OVER () AS overall FROM (
  SELECT merchant_city, {exact_mean_sql('credit_score', 0)} AS avg_credit_score
  FROM raw WHERE merchant_city IS NOT NULL GROUP BY 1
) ORDER BY avg_credit_score DESC NULLS LAST, merchant_city"""
)

TOP_CITIES_STATES_SQL = """
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, row_count FROM (
  SELECT column_name, value, row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) AS rank
  FROM (
    SELECT column_name, value, count(*) AS row_count FROM (
      SELECT 'merchant_city' AS column_name, merchant_city AS value FROM card_txns
      UNION ALL SELECT 'merchant_state', merchant_state FROM card_txns
    ) WHERE value IS NOT NULL GROUP BY 1, 2
  )
) WHERE rank <= 10 ORDER BY column_name, rank
"""
