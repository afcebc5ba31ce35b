"""Monthly crash counts per county, stored and kept correct by applying only new report versions.

The table is a folder. An update compares the report versions that arrive with those it has counted, crash by crash, and adds to
the folder the versions that took effect, with what each replaced, then the counts with these changes applied, and last a
line in its log. Readers see only what the log names, so an update that was cut off has no effect and can be
repeated. Repeating a finished one changes nothing, because none of its versions is new any more.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions.predicates import utc_month
from crashlens.plans.versions import CURRENT_CRASHES_SQL

COUNTS = "RPT_CNTY_ID string, crash_month string, crashes bigint"
#: What a report version adds to the counts: one crash in a county and month, or none if it is voided.
ENTRY = ("REPORT_VERSION", "RPT_CNTY_ID", "crash_month", "counted")


def _updates(spark: SparkSession, table: str) -> list[str]:
    """The names of all finished updates, in order."""
    try:
        return [row.name for row in spark.read.parquet(f"{table}/log").orderBy("number").collect()]
    except AnalysisException:  # no update yet
        return []


def _highest(versions: DataFrame) -> DataFrame:
    """``(CRASH_ID, entry)`` of the highest version of each crash."""
    return versions.groupBy("CRASH_ID").agg(F.max(F.struct(*ENTRY)).alias("entry"))


def read_monthly_counts(spark: SparkSession, table: str) -> DataFrame:
    """``(RPT_CNTY_ID, crash_month, crashes)`` as of the last update; no rows before the first."""
    updates = _updates(spark, table)
    if not updates:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(f"{table}/counts/{updates[-1]}")


def update_monthly_counts(spark: SparkSession, table: str, reports: DataFrame) -> bool:
    """Applies report versions to the table, which is created if need be; returns whether any took effect.

    A crash's higher version replaces what the one before it counted, perhaps in another county or month; a voided one takes it out.
    Versions not above the highest one seen, voided ones included, change nothing. Only crashes in ``reports`` are counted anew.
    """
    updates, name = _updates(spark, table), uuid.uuid4().hex
    incoming = _highest(
        reports.select(
            "CRASH_ID", "REPORT_VERSION", "RPT_CNTY_ID", utc_month("CRASH_TS").alias("crash_month"),
            (F.col("RPT_STATUS") != S.VOIDED).cast("long").alias("counted"),
        )
    )
    if updates:
        seen = spark.read.parquet(*(f"{table}/versions/{update}" for update in updates))
        incoming = incoming.join(_highest(seen).withColumnRenamed("entry", "replaced"), "CRASH_ID", "left").where(
            "replaced IS NULL OR entry.REPORT_VERSION > replaced.REPORT_VERSION"
        )
    else:
        incoming = incoming.withColumn("replaced", F.lit(None).cast(incoming.schema["entry"].dataType))
    incoming.select("CRASH_ID", "entry.*", "replaced").write.parquet(f"{table}/versions/{name}")
    effective = spark.read.parquet(f"{table}/versions/{name}")
    if effective.isEmpty():
        return False
    change = [
        effective.select(f"{prefix}RPT_CNTY_ID", f"{prefix}crash_month", (sign * F.col(f"{prefix}counted")).alias("crashes"))
        for prefix, sign in (("", 1), ("replaced.", -1))
    ]
    read_monthly_counts(spark, table).unionAll(change[0]).unionAll(change[1]).groupBy("RPT_CNTY_ID", "crash_month").agg(
        F.sum("crashes").alias("crashes")
    ).where("crashes > 0").write.parquet(f"{table}/counts/{name}")
    spark.createDataFrame([(len(updates), name)], "number long, name string").coalesce(1).write.mode("append").parquet(f"{table}/log")
    return True


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both counts side by side, 0 where one has none."""
    return (
        before.withColumnRenamed("crashes", "crashes_before").unionByName(after, allowMissingColumns=True)
        .groupBy("RPT_CNTY_ID", "crash_month")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("crashes_before", "crashes")))
    )


#: The counts of :func:`read_monthly_counts`, made at once from all reports.
MONTHLY_COUNTS_SQL = f"""
SELECT RPT_CNTY_ID, strftime(CRASH_TS AT TIME ZONE 'UTC', '%Y-%m') AS crash_month, COUNT(*) AS crashes
FROM ({CURRENT_CRASHES_SQL}) GROUP BY ALL
"""
