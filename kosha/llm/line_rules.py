"""Quality rules over whole documents, with line frequency across the documents of a host.

A line found in a large share of a host's different documents is page furniture. Such lines
are removed, and a document left with too little of its own is rejected. Everything here is
built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.session import stored


# Room for 16 million words in a text; longer ones are sorted in another way.
POSITION_BITS = 24
# Texts that share 80 % of their windows have about a ninth each for themselves.
MIN_VARIETY = 0.2
# Windows of each text that stand for all of them.
SAMPLE_SIZE = 64
SPACE = "[ \\t-\\r]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def _line_keys(text: Column) -> Column:
    """One hash per line, without case, digits, ASCII signs and outer spaces.

    A line of nothing else gives null.
    """
    lines = F.split(F.lower(F.regexp_replace(text, r"[!-@\[-`{-~\r\t]+", "")), "\n")
    return F.transform(lines, lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))


def _sample(text: Column) -> Column:
    """The smallest hashes of the text's different 3-word windows.

    Of two texts' samples about as much is the same as of their windows.
    """
    words = _words(F.lower(text))
    # Bound to a name first, so that the words are split once and not for each window.
    windows = lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    smallest = lambda w: F.slice(F.sort_array(F.array_distinct(windows(w))), 1, SAMPLE_SIZE)
    return F.get(F.transform(F.array(words), smallest), F.lit(0))


def _shared_lines(docs: DataFrame, max_share: float, min_docs: int) -> DataFrame:
    """Per host, the lines in over ``max_share`` of its different texts, and in how many.

    Lines are filtered by the host's number of texts before they are listed, so a list can't hold
    more than (lines in an average text / ``max_share``).
    """
    # The null key stands for the text itself: its count is the host's number of texts.
    keys = F.array_union(F.array(F.lit(None).cast("long")), _line_keys(F.col("text")))
    counted = (
        docs.select("host", F.xxhash64("text").alias("body"), keys.alias("keys"))
        # Apart from the hash above, which would otherwise be computed for each line again.
        .select("host", "body", F.explode("keys").alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("line").isNull() | (F.col("n") >= min_docs))
    )
    counted = stored(counted, "line-counts")
    hosts = counted.where("line is null").select(F.col("host").alias("_host"), F.col("n").alias("texts"))
    common = counted.where("line is not null").join(hosts, F.col("host").eqNullSafe(F.col("_host"))).where(F.col("n") > max_share * F.col("texts"))
    return stored(common.groupBy("host").agg(F.collect_list("line").alias("lines")), "shared-lines")


def frequent_lines(docs: DataFrame, host: str, max_share: float, min_docs: int) -> DataFrame:
    """Per host, the keys of lines in over ``max_share`` of its different texts.

    Copies of one text count once, and a line counts only if the texts around it differ: they
    must have more than ``MIN_VARIETY`` of their windows for themselves. So neither copies nor
    near copies of a document are taken for furniture. ``min_docs`` is the least number of
    texts that must share a line.
    """
    docs = docs.select(F.col(host).alias("host"), "text")
    shared = _shared_lines(docs, max_share, min_docs).withColumnRenamed("host", "_host")
    holders = (
        docs.join(shared, F.col("host").eqNullSafe(F.col("_host")))
        .withColumn("found", F.array_intersect(_line_keys(F.col("text")), "lines"))
        .where(F.size("found") > 0)
        .select("host", F.xxhash64("text").alias("body"), "found", _sample(F.col("text")).alias("sample"))
        .dropDuplicates(["host", "body"])
    )
    windows = holders.select("host", "body", F.explode("found").alias("line"), "sample").select("host", "line", "body", F.explode("sample").alias("window"))
    texts = holders.select("host", F.explode("found").alias("line")).groupBy("host", "line").agg(F.count("*").alias("texts"))
    variety = (
        windows.groupBy("host", "line", "window").agg(F.count("*").alias("n"))
        .groupBy("host", "line").agg(F.count("*").alias("different"), F.sum("n").alias("all"))
        .join(texts.select(F.struct("host", "line").alias("key"), "texts"), F.struct("host", "line") == F.col("key"))
    )
    # One text's sample is needed to hold what all have in common; the rest is their own.
    one = F.col("all") / F.col("texts")
    own = variety.where(F.col("different") - one > MIN_VARIETY * (F.col("all") - one))
    return own.groupBy("host").agg(F.collect_list("line").alias("frequent"))


def _repeats_of_long(windows: str) -> Column:
    """Positions of windows found twice or more, for any number of them."""
    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
    equal = lambda rows, x, i: F.coalesce(F.get(rows, i)["window"] == x["window"], F.lit(False))
    again = lambda rows: F.filter(rows, lambda x, i: equal(rows, x, i + 1) | equal(rows, x, i - 1))
    return F.get(F.transform(F.array(placed), lambda rows: F.transform(again(rows), lambda x: x["at"])), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """Add the word, symbol, repeated-line and repeated-window counts of column ``_text``.

    ``_n_repeat_words`` counts the words inside 3-word windows that occur at least twice.
    """
    out = docs.withColumns({"_words": _words(F.col("_text")), "_lines": F.split("_text", "\n")})
    out = out.withColumns(
        {
            "_n_words": F.size("_words").cast("long"),
            "_word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "_n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"),
            "_filled": F.filter("_lines", lambda x: x.rlike("[^ \\t-\\r]")),
            "_windows": F.slice(
                F.transform("_words", lambda x, i: F.xxhash64(x, F.get("_words", i + 1), F.get("_words", i + 2))),
                1,
                F.greatest(F.size("_words") - 2, F.lit(0)),
            ),
        }
    ).drop("_words")
    # Sorting numbers is fast, so each window is one: its hash with the position in the low bits.
    out = out.withColumn(
        "_sorted", F.sort_array(F.transform("_windows", lambda x, i: x.bitwiseAND(-1 << POSITION_BITS).bitwiseOR(i)))
    )
    at = lambda x: x.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
    window = lambda x: F.get("_windows", at(x))

    def same(x: Column, i: Column) -> Column:
        other = F.get("_sorted", i)
        near = F.shiftrightunsigned(x.bitwiseXOR(other), POSITION_BITS) == 0
        return F.when(near, window(x) == window(other)).otherwise(False)

    repeats = F.transform(F.filter("_sorted", lambda x, i: same(x, i + 1) | same(x, i - 1)), at)
    is_long = F.size("_windows") >= 1 << POSITION_BITS
    out = out.withColumn("_repeats", F.sort_array(F.when(is_long, _repeats_of_long("_windows")).otherwise(repeats)))
    out = out.drop("_windows", "_sorted")
    covered = F.transform("_repeats", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("_repeats", i + 1) - x, F.lit(3))))
    return out.withColumns(
        {
            "_n_dup_lines": (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long"),
            "_n_repeat_words": _total(covered),
        }
    ).drop("_filled", "_repeats")


def judge(
    docs: DataFrame,
    host: str = "source",
    max_share: float = 0.05,
    min_docs: int = 10,
    min_own_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Apply the quality rules to every document.

    Returns one row per input row: ``row`` (all input columns), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_cut_words`` (words in frequent
    lines), ``clean_text`` (the text without those lines), ``base_failed`` (under
    ``min_words`` words or over ``max_repeat_percent`` percent in repeated windows) and
    ``kept``: not ``base_failed``, and at least ``min_own_share`` of the words left.

    A null text has no words and is rejected. A null host is a host of its own. Repeated rows
    are judged alike. An empty table gives an empty result.
    """
    hosts = stored(frequent_lines(docs, host, max_share, min_docs), "frequent-lines")
    rows = docs.select(
        F.struct("*").alias("row"), F.col(host).alias("_host"), F.coalesce("text", F.lit("")).alias("_text")
    )
    out = measure(rows).withColumn("_keys", _line_keys(F.col("_text"))).join(hosts, F.col("_host").eqNullSafe(F.col("host")), "left")
    is_own = lambda _, i: ~F.coalesce(F.array_contains("frequent", F.get("_keys", i)), F.lit(False))
    out = out.withColumn("_own", F.filter("_lines", is_own))
    own_words = _total(F.transform("_own", lambda x: F.size(_words(x)).cast("long")))
    failed = (F.col("_n_words") < min_words) | (100 * F.col("_n_repeat_words") > max_repeat_percent * F.col("_n_words"))
    found = F.struct(
        *(F.col(f"_{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        F.when(F.size("_own") < F.size("_lines"), F.col("_n_words") - own_words)
        .otherwise(F.lit(0).cast("long"))
        .alias("n_cut_words"),
        F.array_join("_own", "\n").alias("clean_text"),
        failed.alias("base_failed"),
    )
    # A filter on the result must not be moved below the counts, which it would then repeat
    # for each word; it stays above a one-element explode.
    return out.select("row", F.explode(F.array(found)).alias("found")).select("row", "found.*").withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_cut_words") >= min_own_share * F.col("n_words")))
