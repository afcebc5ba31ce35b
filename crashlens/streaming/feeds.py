"""Structured Streaming versions of the crash reports.

Each job reads an append-only feed of Parquet files (new files are new rows),
keeps its progress in a checkpoint folder and writes to an output that a
restart neither loses nor doubles:

* row outputs use the file sink, whose commit log makes every micro-batch
  appear exactly once;
* tables that are replaced as a whole after each batch (running counts and
  rankings) are written by ``foreachBatch`` as a new snapshot plus a commit log;
  a batch replayed after a failure adds a snapshot with the same content;
* the crash table takes the versions of each batch and keeps the highest, so a
  replayed batch changes nothing.

``run_*`` functions start a query and return its handle; pass
``available_now=True`` to process what the feed holds and stop, which is
how a scheduled job or a test drives them. The ``read_*`` functions return
the current output as an ordinary DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens import schema as S
from crashlens.functions.predicates import utc_day
from crashlens.operators.ranking import among_top, top_k
from crashlens.plans import analyses as A
from crashlens.plans.versions import append_crash_versions, read_crash_state, visible_crashes


def read_feed(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``path``, a folder or a pattern, with ``table``'s declared schema.

    ``file_pattern`` (a glob such as ``units-*.parquet``) limits the feed to
    matching file names; ``files_per_batch`` caps the files per micro-batch.
    """
    reader = spark.readStream.schema(S.SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _fixed_table(spark: SparkSession, df: DataFrame, checkpoint: str) -> DataFrame:
    """Writes the fixed side of a stream-static join once, beside the checkpoint, and reads it back."""
    path = f"{checkpoint.rstrip('/')}-fixed"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- snapshot tables written from foreachBatch --------------------------------------------------


def _latest_snapshot(spark: SparkSession, table: str) -> int | None:
    try:
        return spark.read.parquet(f"{table}/_log").agg(F.max("snapshot")).first()[0]
    except AnalysisException:  # no log yet
        return None


def write_snapshot(df: DataFrame, table: str) -> None:
    """Writes ``df`` as the next snapshot of ``table`` and then logs it as committed.

    Snapshots are numbered by the table, not by the stream's batches, which start again with a new checkpoint.
    """
    spark = df.sparkSession
    latest = _latest_snapshot(spark, table)
    number = 0 if latest is None else latest + 1
    df.write.mode("overwrite").parquet(f"{table}/snapshot={number}")
    spark.createDataFrame([(number,)], "snapshot long").coalesce(1).write.mode("append").parquet(f"{table}/_log")


def read_snapshot(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot of ``table``, or an empty table before the first batch."""
    latest = _latest_snapshot(spark, table)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/snapshot={latest}")


def _snapshot_sink(table: str, shape: Callable[[DataFrame], DataFrame] = lambda d: d):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(shape(batch), table)

    return sink


# --- motorcycles ---------------------------------------------------------------------------------


def run_two_wheelers(
    spark: SparkSession, feed: str, out: str, checkpoint: str, available_now: bool = True, files_per_batch=None, file_pattern=None
) -> StreamingQuery:
    """Appends each arriving motorcycle unit row to the Parquet table ``out``."""
    units = read_feed(spark, feed, "units", files_per_batch, file_pattern)
    rows = A.two_wheelers(units)
    return _start(rows.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, available_now)


def read_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Rows committed by a file-sink stream (its commit log hides unfinished batches)."""
    try:
        return spark.read.schema(S.SCHEMAS[table]).parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], S.SCHEMAS[table])


# --- running colour counts -----------------------------------------------------------------------

COLOR_COUNTS = T.StructType([T.StructField("VEH_COLOR_ID", T.StringType()), T.StructField("count", T.LongType())])


def run_color_counts(
    spark: SparkSession, feed: str, out: str, checkpoint: str, available_now: bool = True, files_per_batch=None, file_pattern=None
) -> StreamingQuery:
    """Keeps the unit rows per vehicle colour (NULL and ``NA`` included) up to date after every batch.

    The counts live in Spark's state store, one entry per colour, and each
    batch publishes the complete, small table as a snapshot.
    """
    units = read_feed(spark, feed, "units", files_per_batch, file_pattern)
    counts = units.groupBy("VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(out))
    return _start(writer, checkpoint, available_now)


# --- current crash state -------------------------------------------------------------------------


def run_crash_upsert(
    spark: SparkSession, feed: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch=None, file_pattern=None
) -> StreamingQuery:
    """Upserts each batch of report versions into the crash table at ``table``, new or existing.

    A crash takes an incoming version only when it is higher than the one
    held; voided crashes stay in the table as markers. Applying a batch
    twice gives the same state, so a replayed batch after a restart is
    harmless.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_crash_versions(table, batch)

    crashes = read_feed(spark, feed, "crashes", files_per_batch, file_pattern)
    return _start(crashes.writeStream.foreachBatch(upsert), checkpoint, available_now)


def read_current_crashes(spark: SparkSession, table: str) -> DataFrame:
    """The visible crashes of the table; none before the first batch."""
    try:
        return visible_crashes(read_crash_state(spark, table))
    except FileNotFoundError:
        return spark.createDataFrame([], S.CRASHES)


# --- daily first-report counts -------------------------------------------------------------------

DAILY_COUNTS = T.StructType(
    [T.StructField("crash_day", T.DateType()), T.StructField("crashes", T.LongType()), T.StructField("late", T.LongType())]
)


def _first_reports(crashes: DataFrame, late_days: int) -> DataFrame:
    lateness = F.unix_micros("LOAD_TS") - F.unix_micros("CRASH_TS")
    return crashes.where(F.col("REPORT_VERSION") == 1).withColumn(
        "is_late", lateness > F.lit(late_days * 86_400 * 1_000_000)
    )


def run_daily_counts(
    spark: SparkSession,
    feed: str,
    out: str,
    checkpoint: str,
    late_days: int = 30,
    available_now: bool = True,
    files_per_batch=None,
    file_pattern=None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Daily crash counts by UTC day of the crash from the report feed (in load order).

    Two queries share the feed:

    * ``{out}/final`` receives each day's on-time count once, when it can no
      longer change. The event-time watermark trails the newest crash time
      by ``late_days``; as the feed is in load order and a crash loads after
      it happens, every later on-time report of a day is newer than the
      watermark, and once the watermark passes a day no on-time report of
      it can still arrive.
    * ``{out}/current`` holds, after every batch, all days with their
      on-time and late counts so far.

    Repeated first reports count once: copies share crash and times, so
    de-duplication keys on them and its state expires with the watermark.
    """
    firsts = _first_reports(read_feed(spark, feed, "crashes", files_per_batch, file_pattern), late_days)
    on_time = (
        firsts.where(~F.col("is_late"))
        .withWatermark("CRASH_TS", f"{late_days} days")
        .dropDuplicates(["CRASH_ID", "CRASH_TS"])
        .groupBy(F.window("CRASH_TS", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("crashes"))
        .select(utc_day(F.col("day.start")).alias("crash_day"), "crashes")
    )
    final = _start(
        on_time.writeStream.format("parquet").option("path", f"{out}/final").outputMode("append"),
        f"{checkpoint}/final",
        available_now,
    )
    all_days = (
        firsts.withWatermark("LOAD_TS", "1 day")
        .dropDuplicates(["CRASH_ID", "LOAD_TS"])
        .groupBy(utc_day("CRASH_TS").alias("crash_day"))
        .agg(
            F.count(F.when(~F.col("is_late"), 1)).alias("crashes"),
            F.count(F.when(F.col("is_late"), 1)).alias("late"),
        )
    )
    current = _start(
        all_days.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(f"{out}/current")),
        f"{checkpoint}/current",
        available_now,
    )
    return final, current


# --- speeding makes from a charge stream ----------------------------------------------------------

SPEEDING_MAKES = T.StructType([T.StructField("VEH_MAKE_ID", T.StringType()), T.StructField("count", T.LongType())])


def speeding_weights(persons: DataFrame, units: DataFrame, n_states: int = 25, n_colors: int = 10) -> DataFrame:
    """Per crash and make: licensed persons times units in a top state and a top colour.

    A speeding charge of the crash adds this weight to the make, so the
    streaming side only has to count charges; the fixed tables are reduced
    to one row per crash and make once.
    """
    licensed = persons.where(F.col("DRVR_LIC_TYPE_ID").isin(list(S.VALID_LICENCE_TYPES)))
    popular = among_top(
        among_top(units, A.top_vehicle_states(units, n_states), "VEH_LIC_STATE_ID"),
        A.top_vehicle_colors(units, n_colors),
        "VEH_COLOR_ID",
    )
    p = licensed.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_p"))
    u = popular.groupBy("CRASH_ID", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("_u"))
    return u.join(p, "CRASH_ID").select("CRASH_ID", "VEH_MAKE_ID", (F.col("_u") * F.col("_p")).alias("weight"))


def run_speeding_makes(
    spark: SparkSession,
    feed: str,
    persons: DataFrame,
    units: DataFrame,
    out: str,
    checkpoint: str,
    k: int = 5,
    available_now: bool = True,
    files_per_batch=None,
    file_pattern=None,
) -> StreamingQuery:
    """Maintains the top speeding makes as charges arrive; persons and units are fixed tables.

    The per-crash weights from the fixed tables are computed once and
    written next to the checkpoint, so micro-batches join a small stored
    table instead of recomputing the top lists and weights every time.
    """
    weights = _fixed_table(spark, speeding_weights(persons, units), checkpoint)
    charges = read_feed(spark, feed, "charges", files_per_batch, file_pattern).where(F.col("CHARGE").contains("SPEED"))
    per_make = charges.select("CRASH_ID").join(weights, "CRASH_ID").groupBy("VEH_MAKE_ID").agg(
        F.sum("weight").alias("count")
    )
    writer = per_make.writeStream.outputMode("complete").foreachBatch(
        _snapshot_sink(out, lambda batch: top_k(batch, "count", "VEH_MAKE_ID", k))
    )
    return _start(writer, checkpoint, available_now)


# --- licensed hit-and-run vehicles ----------------------------------------------------------------


def run_licensed_hit_and_run(
    spark: SparkSession,
    feed: str,
    persons: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch=None,
    file_pattern=None,
) -> StreamingQuery:
    """Appends each hit-and-run unit with a validly licensed own driver once, when it first arrives.

    The fixed persons table is reduced to the keys of licensed units and
    semi-joined to the stream; the streaming de-duplication remembers the
    flagged units already emitted.
    """
    licensed = _fixed_table(
        spark,
        persons.where(F.col("DRVR_LIC_TYPE_ID").isin(list(S.VALID_LICENCE_TYPES)))
        .select("CRASH_ID", "UNIT_NBR")
        .distinct(),
        checkpoint,
    )
    units = read_feed(spark, feed, "units", files_per_batch, file_pattern)
    flagged = (
        units.where(F.col("VEH_HNR_FL") == S.HIT_AND_RUN_FLAG)
        .select("CRASH_ID", "UNIT_NBR")
        .join(licensed, ["CRASH_ID", "UNIT_NBR"], "left_semi")
        .dropDuplicates(["CRASH_ID", "UNIT_NBR"])
    )
    return _start(
        flagged.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, available_now
    )


FLAGGED_UNITS = T.StructType([T.StructField("CRASH_ID", T.LongType()), T.StructField("UNIT_NBR", T.IntegerType())])

#: The end state of :func:`run_color_counts`, as SQL over the whole units table.
COLOR_COUNTS_SQL = "SELECT VEH_COLOR_ID, COUNT(*) AS count FROM units GROUP BY VEH_COLOR_ID"

#: The end state of :func:`run_daily_counts` (``current``), as SQL over the whole crashes table.
DAILY_COUNTS_SQL = """
WITH f AS (SELECT DISTINCT ON (CRASH_ID) * FROM crashes WHERE REPORT_VERSION = 1)
SELECT CAST(CRASH_TS AT TIME ZONE 'UTC' AS DATE) AS crash_day,
       COUNT(*) FILTER (WHERE epoch_us(LOAD_TS) - epoch_us(CRASH_TS) <= 2592000000000) AS crashes,
       COUNT(*) FILTER (WHERE epoch_us(LOAD_TS) - epoch_us(CRASH_TS) > 2592000000000) AS late
FROM f GROUP BY 1
"""
