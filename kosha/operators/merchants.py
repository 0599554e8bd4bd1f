"""Merchants that go together, and cities whose names may be the same."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosha.operators.profiles import city_spellings, spelling_key
from kosha.session import stored


def merchant_bundles(clean: DataFrame, least_percent: int = 1) -> DataFrame:
    """Sets of merchants that at least ``least_percent`` percent of the clients all use.

    ``lift`` compares that with chance: the share of clients with all of them over the product of
    the shares with each. A client counts once however many transactions it has. Merchants that
    too few clients use can't be in any set and are left out first, so even the client with the
    most merchants has a basket of bounded size.
    """
    pairs = stored(clean.where("client_id is not null and merchant_id is not null").select("client_id", "merchant_id").distinct(), "baskets")
    clients = pairs.select("client_id").distinct().count()
    least = -(-least_percent * clients // 100)
    common = pairs.groupBy("merchant_id").agg(F.count("*").alias("users")).where(F.col("users") >= least)
    baskets = pairs.join(common, "merchant_id", "left_semi").groupBy("client_id").agg(F.collect_list("merchant_id").alias("items"))
    baskets = stored(baskets, "baskets")
    # The model takes a share of the baskets it is given and rounds up; half a client less keeps
    # binary fractions from rounding to one more.
    share = (least - 0.5) / max(baskets.count(), 1)
    sets = FPGrowth(itemsCol="items", minSupport=min(max(share, 0.0), 1.0)).fit(baskets).freqItemsets.where("size(items) > 1")
    sets = sets.select(F.array_sort("items").alias("merchants"), F.col("freq").alias("clients"))
    each = sets.select("merchants", "clients", F.explode("merchants").alias("merchant_id")).join(common, "merchant_id")
    chance = F.product(F.col("users") / F.lit(float(max(clients, 1))))
    return each.groupBy("merchants", "clients").agg((F.col("clients") / F.lit(float(max(clients, 1))) / chance).alias("lift"))


def _parts(name: str, pieces: int) -> str:
    """SQL for the pieces that a name of this length is cut into: its length, their number and text."""
    at = f"(i * char_length({name})) div {pieces}"
    after = f"((i + 1) * char_length({name})) div {pieces}"
    return (
        f"transform(sequence(0, {pieces - 1}), i -> struct(char_length({name}) as size, i as nth, "
        f"substring({name}, cast({at} as int) + 1, cast({after} - {at} as int)) as piece))"
    )


def _candidates(name: str, distance: int) -> str:
    """SQL for every piece that a name within ``distance`` of this one may have left unchanged."""
    n = distance + 1
    sizes = f"sequence(greatest(char_length({name}) - {distance}, 0), char_length({name}) + {distance})"
    start, stop = f"((i * size) div {n})", f"(((i + 1) * size) div {n})"
    shifts = f"sequence(greatest(cast({start} as int) - {distance}, 0), cast({start} as int) + {distance})"
    piece = f"substring({name}, at + 1, cast({stop} - {start} as int))"
    whole = f"filter(transform({shifts}, at -> struct(size, i as nth, {piece} as piece)), x -> char_length(x.piece) = {stop} - {start})"
    return f"array_distinct(flatten(transform({sizes}, size -> flatten(transform(sequence(0, {distance}), i -> {whole})))))"


def city_lookalikes(clean: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs of cities whose names differ in at most ``distance`` letters, the rarer one first.

    A name cut into one piece more than that keeps at least one piece in any name so close, at
    most ``distance`` places away. Names are joined on such pieces, so only likely pairs are
    compared, and none is missed.
    """
    cities = city_spellings(clean).groupBy("canonical_city").agg(F.sum("row_count").alias("n"))
    cities = cities.select(F.col("canonical_city").alias("city"), "n", F.lower(spelling_key("canonical_city")).alias("name"))
    state = F.upper(F.trim("merchant_state"))
    spelled = city_spellings(clean).select("merchant_city", F.col("canonical_city").alias("city"))
    states = (
        clean.where("merchant_state is not null").groupBy("merchant_city", state.alias("state")).agg(F.count("*").alias("n"))
        .join(spelled, "merchant_city").groupBy("city", "state").agg(F.sum("n").alias("n"))
        .withColumn("nth", F.row_number().over(Window.partitionBy("city").orderBy(F.desc("n"), "state")))
        .where("nth = 1").select("city", "state")
    )
    cities = stored(cities.join(states, "city", "left"), "cities")
    left = cities.select(*(F.col(c).alias(f"rare_{c}") for c in cities.columns))
    right = cities.select(*(F.col(c).alias(f"common_{c}") for c in cities.columns))
    pieces = left.select("*", F.explode(F.expr(_parts("rare_name", distance + 1))).alias("key"))
    likely = right.select("*", F.explode(F.expr(_candidates("common_name", distance))).alias("key"))
    is_rarer = (F.col("rare_n") < F.col("common_n")) | ((F.col("rare_n") == F.col("common_n")) & (F.col("rare_city") > F.col("common_city")))
    pairs = pieces.join(likely, "key").where(is_rarer).drop("key").distinct()
    return pairs.withColumn("distance", F.levenshtein("rare_name", "common_name")).where(F.col("distance") <= distance).select(
        "rare_city",
        "common_city",
        "distance",
        F.col("rare_n").alias("rare_rows"),
        F.col("common_n").alias("common_rows"),
        (F.col("rare_state") == F.col("common_state")).alias("same_state"),
    )
