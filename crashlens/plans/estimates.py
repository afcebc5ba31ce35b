"""Estimates: approximate distinct counts, quantiles, top lists and sampled totals.

Approximate aggregates keep a fixed-size sketch per group (HyperLogLog++ for
distinct counts, a Greenwald-Khanna summary for quantiles) that Spark merges
map-side, so their shuffle does not grow with the rows of a group.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions.predicates import known, utc_day
from crashlens.operators.ranking import top_k
from crashlens.plans.analyses import alcohol_zip_counts
from crashlens.plans.breakdowns import UNIT_KEY, distinct_persons, distinct_units
from crashlens.plans.versions import current_crashes


def approx_distinct_crashes_by_make(units: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Estimated distinct crashes per make (NULL and ``NA`` are groups), by HyperLogLog++.

    With the default relative standard deviation of 0.5% (2^16 registers per
    group), an estimate off by 5% is a ten-sigma event, and small groups are
    counted almost exactly by the sketch's linear-counting range.
    """
    return units.groupBy("VEH_MAKE_ID").agg(
        F.approx_count_distinct("CRASH_ID", rsd=relative_error).cast("double").alias("crashes_est")
    )


APPROX_DISTINCT_CRASHES_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(COUNT(DISTINCT CRASH_ID) AS DOUBLE) AS crashes_est FROM units GROUP BY VEH_MAKE_ID
"""


def approx_top_alcohol_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIP codes by alcohol-related unit-person pairs, with their counts.

    Per-crash pre-aggregation makes the exact pair counts as cheap as a
    sketch (one small row per crash and ZIP reaches the shuffle), so the
    counts returned are exact and the top list needs no error margin.
    """
    counts = alcohol_zip_counts(units, persons).withColumnRenamed("count", "count_est")
    return top_k(counts, "count_est", "DRVR_ZIP", k)


def approx_age_quantiles_by_make(persons: DataFrame, units: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile age of each make's primary persons.

    A person belongs to the unit with the same crash and unit number; the
    quantile rank error is at most ``1 / accuracy`` of the group size.

    Both tables may have a row for every person or vehicle, so they are
    always joined by sorting: a few coded columns look small enough to
    broadcast by their compressed files, but would fill the driver. One
    summary holds both quantiles of a make.
    """
    people = distinct_persons(persons, "PRSN_AGE").where(F.col("PRSN_AGE").isNotNull()).select(*UNIT_KEY, "PRSN_AGE")
    makes = distinct_units(units, "VEH_MAKE_ID")
    joined = people.hint("merge").join(makes, list(UNIT_KEY))
    return joined.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        F.percentile_approx("PRSN_AGE", [0.5, 0.9], accuracy).alias("ages"),
    ).select(
        "VEH_MAKE_ID", "persons", F.col("ages")[0].cast("int").alias("age_p50"), F.col("ages")[1].cast("int").alias("age_p90")
    )


def sampled_casualties_by_make(units: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Casualties (injuries plus deaths) per known make estimated from a Bernoulli row sample.

    Each unit row is kept with probability ``fraction`` inside its own task
    (no shuffle); sums over the sample are scaled by ``1 / fraction``. A row
    with a NULL count adds nothing, as in the exact total.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    casualties = F.col("TOT_INJRY_CNT").cast("long") + F.col("DEATH_CNT").cast("long")
    sample = units.where(known("VEH_MAKE_ID", [S.NA])).sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.sum(casualties).alias("sampled_casualties"),
        (F.sum(casualties) / F.lit(fraction)).alias("casualties_est"),
        (F.count(F.lit(1)) / F.lit(fraction)).alias("rows_est"),
    ).withColumn("fraction", F.lit(fraction))


# --- distinct vehicles of any period ----------------------------------------------------------


def write_daily_vehicles(units: DataFrame, crashes: DataFrame, path: str) -> None:
    """Stores one small summary per UTC day with current crashes: a sketch of the VINs in them.

    The sketches hold 2^14 registers, which gives a standard error of 0.8 %. They can be merged, so a vehicle seen on
    several days still counts once.
    """
    days = current_crashes(crashes).select("CRASH_ID", utc_day("CRASH_TS").alias("day"))
    vehicles = units.select("CRASH_ID", F.concat(F.lit("VIN "), "VIN").alias("VIN"))  # a sketch leaves out empty texts
    days.join(vehicles, "CRASH_ID", "left").groupBy("day").agg(F.hll_sketch_agg("VIN", 14).alias("vehicles")).write.parquet(path)


def month_ranges(first: datetime.date, last: datetime.date) -> list[tuple[datetime.date, datetime.date]]:
    """Every range of whole calendar months from the month of ``first`` to that of ``last``."""
    months = range(12 * first.year + first.month - 1, 12 * last.year + last.month + 1)
    starts = [datetime.date(month // 12, month % 12 + 1, 1) for month in months]
    return [(a, b - datetime.timedelta(days=1)) for i, a in enumerate(starts) for b in starts[i + 1 :]]


def distinct_vehicles(
    spark: SparkSession, summaries: str, ranges: list[tuple[datetime.date, datetime.date]] | None = None
) -> DataFrame:
    """``vehicles_est``, the estimated number of distinct vehicles, of each range of days (both ends included).

    Only the stored summaries are read. Days that no range parts are merged first, so many long ranges stay cheap. By default
    all ranges of whole months with crashes are answered.
    """
    daily = spark.read.parquet(summaries)
    if ranges is None:
        first, last = daily.agg(F.min("day"), F.max("day")).first()
        ranges = month_ranges(first, last) if first else []
    wanted = spark.createDataFrame(ranges, "from_day date, to_day date").distinct()
    if not ranges:
        return wanted.withColumn("vehicles_est", F.lit(0.0))
    cuts = sorted({a for a, _ in ranges} | {b + datetime.timedelta(days=1) for _, b in ranges})
    spans = spark.createDataFrame(list(zip(cuts, cuts[1:])), "start date, end date")
    merged = daily.join(F.broadcast(spans), (F.col("day") >= F.col("start")) & (F.col("day") < F.col("end"))).groupBy("start").agg(
        F.hll_union_agg("vehicles").alias("vehicles")
    )
    return wanted.join(merged, F.col("start").between(F.col("from_day"), F.col("to_day")), "left").groupBy("from_day", "to_day").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("vehicles")), F.lit(0)).cast("double").alias("vehicles_est")
    )
