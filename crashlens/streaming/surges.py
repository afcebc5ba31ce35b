"""A stream of hours in which unusually many new crash reports arrive from a county.

First reports are counted per county and clock hour of their load time in Spark's state store. Once the feed's time passes an hour, its
counts are final: they join those of the weeks before, which every batch hands on to the next, and the hour is judged. So no report is
read twice, and how the feed is split into batches makes no difference.

Reports of any county move the feed's time on. For a feed that may fall silent as a whole, write clock rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.streaming.feeds import _start, read_feed

SURGES = "RPT_CNTY_ID string, hour_start timestamp, reports bigint, usual_per_hour double"
#: Reports per county and hour (seconds since 1970); ``ended`` marks the hours that a batch has to judge.
HOURS = "RPT_CNTY_ID string, hour bigint, reports bigint, ended boolean"
HOUR = 3600


def write_clock(spark: SparkSession, clock: str, time: datetime) -> None:
    """Tells streams that read ``clock`` that every report loaded before ``time`` has arrived."""
    spark.createDataFrame([(time,)], "LOAD_TS timestamp").coalesce(1).write.mode("append").parquet(clock)


def run_surge_alerts(
    spark: SparkSession, feed: str, clock: str, out: str, checkpoint: str, least: int = 3, factor: float = 5.0, history_hours: int = 672,
    available_now: bool = True, files_per_batch=None, file_pattern=None,
) -> StreamingQuery:
    """Adds each surge to the table ``out`` once its hour is over.

    An hour is a surge when a county sent at least ``least`` first reports in it, and more than ``factor`` times as many as in
    the average one of the ``history_hours`` before. Reports come in load order; repeats of one count once. ``clock`` is a folder of
    Parquet files with a ``LOAD_TS`` (see :func:`write_clock`), which must exist. Reports without a county are left out.
    A batch that is run again after a stop replaces its own output, so ``out`` belongs to one ``checkpoint``.
    """
    before = Window.partitionBy("RPT_CNTY_ID").orderBy("hour").rangeBetween(-history_hours * HOUR, -HOUR)

    def judge(batch: DataFrame, number: int) -> None:
        session, hours = batch.sparkSession, batch.where("RPT_CNTY_ID IS NOT NULL").withColumn("ended", F.lit(True))
        if number:
            earlier = session.read.schema(HOURS).parquet(f"{out}/hours/batch={number - 1}")
            last = earlier.agg(F.max("hour").alias("hour")).first().hour or 0
            hours = hours.unionByName(earlier.where(F.col("hour") > last - history_hours * HOUR).withColumn("ended", F.lit(False)))
        hours.write.mode("overwrite").parquet(f"{out}/hours/batch={number}")
        (
            session.read.schema(HOURS).parquet(f"{out}/hours/batch={number}")
            .withColumn("usual_per_hour", F.coalesce(F.sum("reports").over(before), F.lit(0)) / history_hours)
            .where(F.col("ended") & (F.col("reports") >= least) & (F.col("reports") > factor * F.col("usual_per_hour")))
            .select("RPT_CNTY_ID", F.timestamp_seconds("hour").alias("hour_start"), "reports", "usual_per_hour")
            .write.mode("overwrite").parquet(f"{out}/surges/batch={number}")
        )

    reports = read_feed(spark, feed, "crashes", files_per_batch, file_pattern).where("REPORT_VERSION = 1")
    ticks = spark.readStream.schema("LOAD_TS timestamp").parquet(clock)
    hourly = (
        reports.select("CRASH_ID", "LOAD_TS", "RPT_CNTY_ID").unionByName(ticks, allowMissingColumns=True)
        # Rows at the watermark itself count as late, so it stays a second behind the newest row.
        .withWatermark("LOAD_TS", "1 second").dropDuplicates(["CRASH_ID", "LOAD_TS"])
        .groupBy("RPT_CNTY_ID", F.window("LOAD_TS", "1 hour").alias("hour")).agg(F.count(F.lit(1)).alias("reports"))
        .select("RPT_CNTY_ID", F.unix_seconds("hour.start").alias("hour"), "reports")
    )
    return _start(hourly.writeStream.outputMode("append").foreachBatch(judge), checkpoint, available_now)


def read_surges(spark: SparkSession, out: str) -> DataFrame:
    """The surges found so far."""
    return spark.read.schema(SURGES).parquet(f"{out}/surges/batch=*")


#: All surges of the crashes table, the last hour included.
SURGES_SQL = """
WITH f AS (SELECT DISTINCT CRASH_ID, LOAD_TS, RPT_CNTY_ID FROM crashes WHERE REPORT_VERSION = 1 AND RPT_CNTY_ID IS NOT NULL),
h AS (SELECT RPT_CNTY_ID, date_trunc('hour', LOAD_TS) AS hour_start, COUNT(*) AS reports FROM f GROUP BY ALL),
u AS (SELECT *, coalesce(SUM(reports) OVER (PARTITION BY RPT_CNTY_ID ORDER BY hour_start
        RANGE BETWEEN INTERVAL 672 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) / 672 AS usual_per_hour FROM h)
SELECT RPT_CNTY_ID, hour_start, reports, usual_per_hour FROM u WHERE reports >= 3 AND reports > 5 * usual_per_hour
"""
