"""What trips have in common, and which trips are unlike the others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.time import wall_clock_minutes_between
from meterline.operators.quantiles import counted_quantiles
from meterline.schemas import DROPOFF, PICKUP
from meterline.sources.constant import constant_frame
from meterline.workspace import stored_once

#: What a pattern can set, with its type.
ATTRIBUTES = {"PULocationID": "bigint", "DOLocationID": "bigint", "pickup_hour": "int", "RatecodeID": "double", "payment_type": "bigint"}
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def frequent_patterns(clean: DataFrame, least_share: float = 0.001) -> DataFrame:
    """Combinations of two to five attribute values that at least ``least_share`` of all trips have.

    Columns: the five attributes (null where the pattern sets none), ``trip_count``, ``share`` and ``lift``, which
    is the share divided by what chance would give.  The trips are read once: those alike in all five attributes
    become one row with their count.  A pattern is never more frequent than its single values, so values that are
    not frequent on their own (at most a thousand of each attribute are, with the default share) are left out before
    every combination of attributes is counted.
    """
    names = list(ATTRIBUTES)
    rows = clean.withColumn("pickup_hour", F.hour(PICKUP)).select(*[F.col(n).cast(kind).alias(n) for n, kind in ATTRIBUTES.items()])
    alike = stored_once(rows.groupBy(*names).agg(F.count("*").alias("_n")), "alike-trips")
    total = alike.agg(F.sum("_n")).first()[0] or 0
    least = least_share * total * (1 - 1e-12)

    each = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("string").alias("value")) for n in names])).alias("v")
    singles = alike.select(each, "_n").filter("v.value IS NOT NULL").groupBy("v.name", "v.value").agg(F.sum("_n").alias("_c")).filter(F.col("_c") >= least)
    frequent = constant_frame(clean.sparkSession, [tuple(r) for r in singles.collect()], singles.schema)
    known = alike
    for n, kind in ATTRIBUTES.items():
        of_one = frequent.filter(F.col("name") == n).select(F.col("value").cast(kind).alias(n), F.log(F.col("_c") / total).alias(f"_{n}"))
        known = known.join(F.broadcast(of_one), n, "left").withColumn(n, F.when(F.col(f"_{n}").isNotNull(), F.col(n)))
    chances = [F.max(f"_{n}").alias(f"_{n}") for n in names]
    whole = known.groupBy(*names).agg(F.sum("_n").alias("_n"), *chances)

    # A null in an attribute that the combination uses means that these trips do not show it.
    unused = {n: F.grouping(n).alias(f"_without_{n}") for n in names}
    counted = whole.cube(*names).agg(F.sum("_n").alias("trip_count"), *unused.values(), *chances).filter(F.col("trip_count") >= least)
    for n in names:
        counted = counted.filter((F.col(f"_without_{n}") == 1) | F.col(n).isNotNull())
    patterns = counted.filter(sum(F.col(f"_without_{n}").cast("int") for n in names) <= len(names) - 2)
    chance = F.exp(sum((F.when(F.col(n).isNotNull(), F.col(f"_{n}")).otherwise(0.0) for n in names), F.lit(0.0)))
    share = F.col("trip_count") / total
    return patterns.select(*names, "trip_count", share.alias("share"), (share / chance).alias("lift"))


def odd_scores(valid: DataFrame) -> DataFrame:
    """Every trip with ``odd_score``, from 0 to 1: how far it lies from the others in distance, duration and total.

    Distances are measured on logarithms and along the directions in which trips really vary (Mahalanobis),
    so a long trip is odd, and so is one whose price does not fit its length.  Means and covariances take one pass,
    and scoring another.  A trip with a value that is no finite number gets 1.
    """
    measures = {"_a": F.col("trip_distance"), "_b": wall_clock_minutes_between(PICKUP, DROPOFF), "_c": F.col("total_amount")}
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (v > 0) & (v < float("inf"))
    rows = valid.select("*", *[F.when(finite(v.cast("double")), F.ln(v.cast("double"))).alias(k) for k, v in measures.items()])
    names = list(measures)
    whole = F.col("_a").isNotNull() & F.col("_b").isNotNull() & F.col("_c").isNotNull()
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    stats = rows.filter(whole).agg(*[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)], *[F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in pairs]).first()
    means = [stats[f"m{i}"] or 0.0 for i in range(3)]
    spread = np.zeros((3, 3))
    for i, j in pairs:
        spread[i, j] = spread[j, i] = stats[f"c{i}{j}"] or 0.0
    weights = np.linalg.pinv(spread, rcond=1e-9, hermitian=True)
    off = [F.col(n) - F.lit(float(m)) for n, m in zip(names, means, strict=True)]
    far = sum((F.lit(float(weights[i, j] * (1 if i == j else 2))) * off[i] * off[j] for i, j in pairs), F.lit(0.0))
    far = F.greatest(far, F.lit(0.0))
    score = F.coalesce(F.when(whole, far / (far + len(names))), F.lit(1.0))
    shown = ["source_month", "VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "RatecodeID", "trip_distance", "total_amount"]
    return rows.select(*shown, score.alias("odd_score"))


def airport_fares(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Per airport zone and rate code: trips, and quantiles of their fares and distances.

    A trip between two airports counts for both, one within an airport once.
    """
    airports = F.broadcast(zones.filter("service_zone = 'Airports'").select(F.col("LocationID").cast("int").alias("location_id"), F.col("Zone").alias("zone")))
    ends = F.explode(F.array_distinct(F.array("PULocationID", "DOLocationID"))).alias("_end")
    trips = clean.select("RatecodeID", "fare_amount", "trip_distance", ends).join(airports, F.col("_end") == F.col("location_id"))
    coded = trips.withColumn("rate_code_id", F.col("RatecodeID").cast("int"))
    group = ["location_id", "zone", "rate_code_id"]
    counts = coded.groupBy(*group).agg(F.count("*").alias("trip_count"))
    found = counted_quantiles(coded, ["fare_amount", "trip_distance"], QUANTILES, ["location_id", "rate_code_id"])
    named = [F.col(f"{c}_{q}").alias(f"{short}_{q}") for c, short in (("fare_amount", "fare"), ("trip_distance", "distance")) for q in QUANTILES]
    return counts.join(found, ["location_id", "rate_code_id"], "left").select(*group, "trip_count", *named)


__all__ = ["airport_fares", "frequent_patterns", "odd_scores"]
