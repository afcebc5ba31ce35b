"""Patterns over current crashes: where crashes cluster, which follow others, and circumstances that occur together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.plans.versions import CURRENT_CRASHES_SQL, current_crashes

EARTH_RADIUS = 6_371_000.0


def fatal_crash_ids(persons: DataFrame) -> DataFrame:
    """``(CRASH_ID, _fatal)`` of every crash in which someone was killed."""
    return persons.where(F.col("PRSN_INJRY_SEV_ID") == S.KILLED).select("CRASH_ID", F.lit(1).alias("_fatal")).distinct()


def within_reach(points: DataFrame, others: DataFrame, reach: dict[str, tuple[float, float]], prefix: str = "_") -> DataFrame:
    """Pairs of rows of both tables that may be near; the columns of ``others`` get the ``prefix``.

    No pair is left out whose second value lies in ``value - before`` to ``value + after`` for each column of ``reach``, which holds
    ``(before, after)``. Cells are twice as wide as that range, so a row of ``points`` is copied to the cell or two that its range
    touches along each column, and a row of ``others`` stays single. The caller drops pairs that are too far apart.
    """
    ends = {c: (f"_cell_{c}", 2.0 * (before + after)) for c, (before, after) in reach.items()}
    others = others.withColumnsRenamed({c: f"{prefix}{c}" for c in others.columns})
    others = others.withColumns({cell: F.floor(F.col(f"{prefix}{c}") / width) for c, (cell, width) in ends.items()})
    for c, (cell, width) in ends.items():
        first, last = F.floor((F.col(c) - reach[c][0]) / width), F.floor((F.col(c) + reach[c][1]) / width)
        points = points.withColumn(cell, F.explode(F.sequence(first, last)))
    cells = [cell for cell, _ in ends.values()]
    return points.join(others, cells).drop(*cells)


def crash_black_spots(crashes: DataFrame, persons: DataFrame, radius: float = 500.0) -> DataFrame:
    """For every located current crash, the other crashes and fatal crashes within ``radius`` metres.

    Crashes at one point are counted together first. Points are placed in space (metres from the Earth's centre) and in
    cubes of the radius's size, so all neighbours of a point lie in the 27 cubes around it, also at the poles and the
    date line. Two points are near when their straight distance is at most that of an arc of ``radius``.
    """
    located = (
        current_crashes(crashes).where("LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL")
        .select("CRASH_ID", "LATITUDE", "LONGITUDE").join(fatal_crash_ids(persons), "CRASH_ID", "left")
    )
    lat, lon = F.radians("LATITUDE"), F.radians("LONGITUDE")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = (
        located.groupBy("LATITUDE", "LONGITUDE").agg(F.count(F.lit(1)).alias("n"), F.count("_fatal").alias("n_fatal"))
        .withColumns({axis: EARTH_RADIUS * value for axis, value in place.items()})
    )
    cube = {f"c{axis}": F.floor(F.col(axis) / radius) for axis in place}
    others = points.select(*(F.col(axis).alias(f"_{axis}") for axis in place), "n", "n_fatal", *(c.alias(k) for k, c in cube.items()))
    around = points.select("LATITUDE", "LONGITUDE", *place, *(c.alias(k) for k, c in cube.items()))
    for axis in cube:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    chord = 2 * EARTH_RADIUS * math.sin(radius / (2 * EARTH_RADIUS))
    distance = sum((F.col(axis) - F.col(f"_{axis}")) ** 2 for axis in place)
    near = (
        around.join(others, list(cube)).where(distance <= chord**2)
        .groupBy("LATITUDE", "LONGITUDE").agg(F.sum("n").alias("n"), F.sum("n_fatal").alias("n_fatal"))
    )
    return located.join(near, ["LATITUDE", "LONGITUDE"]).select(
        "CRASH_ID", "LATITUDE", "LONGITUDE", (F.col("n") - 1).alias("nearby_crashes"),
        (F.col("n_fatal") - F.coalesce("_fatal", F.lit(0))).alias("nearby_fatal_crashes"),
    )


CRASH_BLACK_SPOTS_SQL = f"""
WITH c AS (SELECT CRASH_ID, LATITUDE, LONGITUDE, radians(LATITUDE) AS a, radians(LONGITUDE) AS o,
                  CRASH_ID IN (SELECT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS fatal
           FROM ({CURRENT_CRASHES_SQL}) WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL)
SELECT c.CRASH_ID, c.LATITUDE, c.LONGITUDE, COUNT(d.CRASH_ID) AS nearby_crashes,
       COUNT(d.CRASH_ID) FILTER (WHERE d.fatal) AS nearby_fatal_crashes
FROM c LEFT JOIN c d ON c.CRASH_ID <> d.CRASH_ID AND abs(c.LATITUDE - d.LATITUDE) < 0.0046 AND
  2 * 6371000 * asin(sqrt(sin((c.a - d.a) / 2) ** 2 + cos(c.a) * cos(d.a) * sin((c.o - d.o) / 2) ** 2)) <= 500
GROUP BY ALL
"""


def secondary_crashes(crashes: DataFrame, hours: float = 2.0, radius: float = 2000.0) -> DataFrame:
    """Current crashes that happened at most ``hours`` after and ``radius`` metres from another one.

    ``earlier_crashes`` counts those others, ``primary_crash_id`` is the latest of them (the smallest id of equally late ones),
    and ``minutes_after`` the time since. Crashes without a place are left out. Crashes meet in cells of space and time
    (:func:`within_reach`), so the work grows with how many crashes one area sees within hours.
    """
    span = round(hours * 3_600_000_000)
    lat, lon = F.radians("LATITUDE"), F.radians("LONGITUDE")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    located = current_crashes(crashes).where("LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL").select(
        "CRASH_ID", F.unix_micros("CRASH_TS").alias("at"), *((EARTH_RADIUS * value).alias(axis) for axis, value in place.items())
    )
    pairs = within_reach(located, located, {axis: (radius, radius) for axis in place} | {"at": (span, 0)})
    chord = 2 * EARTH_RADIUS * math.sin(radius / (2 * EARTH_RADIUS))
    distance = sum((F.col(axis) - F.col(f"_{axis}")) ** 2 for axis in place)
    since = F.col("at") - F.col("_at")
    return (
        pairs.where((since > 0) & (since <= span) & (distance <= chord**2))
        .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("earlier_crashes"), F.min(F.struct(since.alias("since"), "_CRASH_ID")).alias("last"))
        .select("CRASH_ID", "earlier_crashes", F.col("last._CRASH_ID").alias("primary_crash_id"),
                (F.col("last.since") / 60_000_000).alias("minutes_after"))
    )


SECONDARY_CRASHES_SQL = f"""
WITH c AS (SELECT CRASH_ID, epoch_us(CRASH_TS) AS at, LATITUDE, radians(LATITUDE) AS a, radians(LONGITUDE) AS o
           FROM ({CURRENT_CRASHES_SQL}) WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL)
SELECT c.CRASH_ID, COUNT(*) AS earlier_crashes, arg_min(d.CRASH_ID, (c.at - d.at, d.CRASH_ID)) AS primary_crash_id,
       MIN(c.at - d.at) / 60000000 AS minutes_after
FROM c JOIN c d ON c.at > d.at AND c.at - d.at <= 7200000000 AND abs(c.LATITUDE - d.LATITUDE) < 0.0181 AND
  2 * 6371000 * asin(sqrt(sin((c.a - d.a) / 2) ** 2 + cos(c.a) * cos(d.a) * sin((c.o - d.o) / 2) ** 2)) <= 2000
GROUP BY c.CRASH_ID
"""

#: Values that name no circumstance.
NO_ITEM = ("NA", "NONE", "UNKNOWN")


def crash_circumstances(crashes: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """``(items, fatal)`` of every current crash: its weather, light and contributing factors as ``FIELD=value``, sorted."""

    def item(column: str, field: str) -> F.Column:
        return F.when(~F.col(column).isin(*NO_ITEM), F.concat(F.lit(f"{field}="), column))

    factors = (
        units.select("CRASH_ID", F.explode(F.array(*(item(f"CONTRIB_FACTR_{i}_ID", "CONTRIB_FACTR_ID") for i in (1, 2)))).alias("item"))
        .where("item IS NOT NULL").groupBy("CRASH_ID").agg(F.collect_set("item").alias("factors"))
    )
    conditions = F.array_compact(F.array(*(item(c, c) for c in ("WTHR_COND_ID", "LIGHT_COND_ID"))))
    return (
        current_crashes(crashes).select("CRASH_ID", conditions.alias("conditions"))
        .join(factors, "CRASH_ID", "left").join(fatal_crash_ids(persons), "CRASH_ID", "left")
        .select(
            F.sort_array(F.concat("conditions", F.coalesce("factors", F.array().cast("array<string>")))).alias("items"),
            F.col("_fatal").isNotNull().alias("fatal"),
        )
    )


def factor_combinations(circumstances: DataFrame, support: float = 0.01) -> DataFrame:
    """Sets of circumstances that at least a share ``support`` of all crashes hold, and how much deadlier they are.

    Frequent sets come from FP-growth. Their fatal crashes are then counted over the different item lists,
    of which there are far fewer than crashes. ``lift`` is the fatal share of a set's crashes divided by that of all crashes,
    NULL when no crash is fatal. ``circumstances`` (see :func:`crash_circumstances`) is read several times, so it should be stored.
    """
    lists = circumstances.groupBy("items").agg(F.count(F.lit(1)).alias("n"), F.count_if("fatal").alias("n_fatal"))
    total = lists.agg(F.sum("n").alias("crashes"), F.sum("n_fatal").alias("fatal")).first()
    if not total.crashes:
        return circumstances.sparkSession.createDataFrame(
            [], "items array<string>, crashes bigint, fatal_crashes bigint, lift double"
        )
    # The library rounds its threshold up, so it gets a slightly lower one; the exact test follows.
    model = FPGrowth(itemsCol="items", minSupport=support * (1 - 1e-9)).fit(circumstances)
    frequent = model.freqItemsets.where(F.col("freq") / total.crashes >= support).select(
        F.sort_array("items").alias("items"), F.col("freq").alias("crashes")
    )
    holders = lists.where("n_fatal > 0").select(F.col("items").alias("held"), "n_fatal", F.explode("items").alias("first"))
    fatal = (
        frequent.select("items", F.col("items")[0].alias("first")).join(holders, "first")
        .where(F.size(F.array_except("items", "held")) == 0).groupBy("items").agg(F.sum("n_fatal").alias("fatal_crashes"))
    )
    counted = frequent.join(fatal, "items", "left").withColumn("fatal_crashes", F.coalesce("fatal_crashes", F.lit(0)).cast("long"))
    return counted.withColumn(
        "lift", F.try_divide(F.col("fatal_crashes") / F.col("crashes"), F.lit(total.fatal / total.crashes))
    )
