"""Crash report versions: current state, lateness and reports over current crashes.

The ``crashes`` table is a feed of report versions. A crash's current state
is its version with the highest ``REPORT_VERSION`` whatever the load order,
and a ``VOIDED`` current version retracts the crash. Rows sharing crash and
version are copies.

Picking the highest version is ``row_number`` over a window partitioned by
crash; Catalyst plans the ``rank = 1`` filter as a ``WindowGroupLimit`` that
already keeps one row per crash and partition before the shuffle.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions.predicates import utc_month, utc_wall_clock
from crashlens.plans.breakdowns import PERSON_KEY, UNIT_KEY, distinct_units


def latest_versions(crashes: DataFrame) -> DataFrame:
    """Each crash's row with the highest report version, voided ones included."""
    w = Window.partitionBy("CRASH_ID").orderBy(F.col("REPORT_VERSION").desc())
    return crashes.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


def current_crashes(crashes: DataFrame) -> DataFrame:
    """Current state of every crash: highest version wins, voided crashes removed."""
    return latest_versions(crashes).where(F.col("RPT_STATUS") != S.VOIDED)


CURRENT_CRASHES_SQL = """
SELECT * EXCLUDE (pos) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY REPORT_VERSION DESC) AS pos FROM crashes)
WHERE pos = 1 AND RPT_STATUS <> 'VOIDED'
"""


def _killed_persons(persons: DataFrame) -> DataFrame:
    return persons.where(F.col("PRSN_INJRY_SEV_ID") == S.KILLED).select(*PERSON_KEY).distinct()


def monthly_crash_trend(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Current crashes and people killed per UTC calendar month of the crash."""
    current = current_crashes(crashes).select("CRASH_ID", utc_month("CRASH_TS").alias("crash_month"))
    killed = _killed_persons(persons).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_killed"))
    return current.join(killed, "CRASH_ID", "left").groupBy("crash_month").agg(
        F.count(F.lit(1)).alias("crashes"), F.coalesce(F.sum("_killed"), F.lit(0)).alias("persons_killed")
    )


MONTHLY_CRASH_TREND_SQL = f"""
WITH cur AS (SELECT CRASH_ID, strftime(CRASH_TS AT TIME ZONE 'UTC', '%Y-%m') AS crash_month FROM ({CURRENT_CRASHES_SQL})),
     k AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')
SELECT crash_month, COUNT(DISTINCT cur.CRASH_ID) AS crashes, COUNT(k.CRASH_ID) AS persons_killed
FROM cur LEFT JOIN k USING (CRASH_ID) GROUP BY crash_month
"""


def county_fatality_counts(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Current crashes, fatal crashes and people killed per reporting county."""
    current = current_crashes(crashes).select("CRASH_ID", "RPT_CNTY_ID")
    killed_per_crash = _killed_persons(persons).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_killed"))
    joined = current.join(killed_per_crash, "CRASH_ID", "left")
    return joined.groupBy("RPT_CNTY_ID").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count("_killed").alias("fatal_crashes"),
        F.coalesce(F.sum("_killed"), F.lit(0).cast("long")).alias("persons_killed"),
    )


COUNTY_FATALITY_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}),
     k AS (SELECT CRASH_ID, COUNT(*) AS n FROM (
             SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')
           GROUP BY CRASH_ID)
SELECT RPT_CNTY_ID, COUNT(*) AS crashes, COUNT(k.n) AS fatal_crashes, CAST(coalesce(SUM(k.n), 0) AS BIGINT) AS persons_killed
FROM cur LEFT JOIN k USING (CRASH_ID) GROUP BY RPT_CNTY_ID
"""


def late_report_share(crashes: DataFrame, days: int = 30) -> DataFrame:
    """Per crash month, the share of first reports loaded more than ``days`` days after the crash."""
    first = crashes.where(F.col("REPORT_VERSION") == 1).select("CRASH_ID", "CRASH_TS", "LOAD_TS").distinct()
    lateness = F.unix_micros("LOAD_TS") - F.unix_micros("CRASH_TS")
    late = lateness > F.lit(days * 86_400 * 1_000_000)
    return (
        first.select(utc_month("CRASH_TS").alias("crash_month"), late.alias("_late"))
        .groupBy("crash_month")
        .agg(F.count(F.lit(1)).alias("first_reports"), F.count(F.when(F.col("_late"), 1)).alias("late_reports"))
        .withColumn("share", F.col("late_reports") / F.col("first_reports"))
    )


LATE_REPORT_SHARE_SQL = """
WITH f AS (SELECT DISTINCT ON (CRASH_ID) * FROM crashes WHERE REPORT_VERSION = 1)
SELECT strftime(CRASH_TS AT TIME ZONE 'UTC', '%Y-%m') AS crash_month, COUNT(*) AS first_reports,
       COUNT(*) FILTER (WHERE epoch_us(LOAD_TS) - epoch_us(CRASH_TS) > 2592000000000) AS late_reports,
       COUNT(*) FILTER (WHERE epoch_us(LOAD_TS) - epoch_us(CRASH_TS) > 2592000000000) / COUNT(*) AS share
FROM f GROUP BY 1
"""


def hit_and_run_by_county(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Hit-and-run vehicles and crashes per reporting county of current crashes."""
    current = current_crashes(crashes).select("CRASH_ID", "RPT_CNTY_ID")
    hnr = units.where(F.col("VEH_HNR_FL") == S.HIT_AND_RUN_FLAG).select(*UNIT_KEY).distinct()
    per_crash = hnr.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_units"))
    return (
        per_crash.join(current, "CRASH_ID")
        .groupBy("RPT_CNTY_ID")
        .agg(F.sum("_units").alias("hit_and_run_units"), F.count(F.lit(1)).alias("crashes"))
    )


HIT_AND_RUN_BY_COUNTY_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}),
     h AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE VEH_HNR_FL = 'Y')
SELECT RPT_CNTY_ID, COUNT(*) AS hit_and_run_units, COUNT(DISTINCT CRASH_ID) AS crashes
FROM h JOIN cur USING (CRASH_ID) GROUP BY RPT_CNTY_ID
"""


def unit_facts(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Each distinct unit with crash time, county and UTC crash month of its current report."""
    current = current_crashes(crashes).select(
        "CRASH_ID", "CRASH_TS", "RPT_CNTY_ID", utc_month("CRASH_TS").alias("crash_month")
    )
    return distinct_units(units).join(current, "CRASH_ID")


def write_unit_facts_by_month(units: DataFrame, crashes: DataFrame, path: str) -> DataFrame:
    """Writes :func:`unit_facts` as Parquet in one folder per crash month, replacing earlier output.

    Rows are rebalanced on the month before the write: adaptive execution
    splits a heavy month over several tasks and packs light months together,
    so file sizes stay even without one task per month. Returns the units
    written per month, read back from the written table.
    """
    facts = unit_facts(units, crashes)
    facts.hint("rebalance", "crash_month").write.mode("overwrite").partitionBy("crash_month").parquet(path)
    written = facts.sparkSession.read.schema(facts.schema).parquet(path)
    return written.groupBy("crash_month").agg(F.count(F.lit(1)).alias("units"))


UNIT_FACTS_BY_MONTH_SQL = f"""
SELECT strftime(CRASH_TS AT TIME ZONE 'UTC', '%Y-%m') AS crash_month, COUNT(*) AS units
FROM (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR) * FROM units) u JOIN ({CURRENT_CRASHES_SQL}) c USING (CRASH_ID)
GROUP BY 1
"""


# --- a current-state crash table kept up to date by merges ------------------------------------
#
# The table is a folder of Parquet files to which every merge appends the highest version of each crash in
# its batch, if the table doesn't hold it yet; nothing is rewritten, and readers take the highest version per
# crash. A batch merged twice leaves the table as it was, and so does a late lower version. Streams append without
# reading the table; a batch that a restarted one replays adds copies, which change nothing for readers. Voided
# versions stay in the table as markers that hide their crash. Compact the table once it holds several rows per crash.


def read_crash_state(spark, table: str) -> DataFrame:
    """The highest version of every crash in the table, voided markers included."""
    try:
        return latest_versions(spark.read.schema(S.CRASHES).parquet(table))
    except AnalysisException as error:
        raise FileNotFoundError(f"no crash table at {table}") from error


def visible_crashes(state: DataFrame) -> DataFrame:
    """Crashes of a state whose current version is not voided."""
    return state.where(F.col("RPT_STATUS") != S.VOIDED)


def append_crash_versions(table: str, batch: DataFrame) -> None:
    """Adds a batch of report versions to the table, which is created if need be."""
    latest_versions(batch).select(*S.CRASHES.names).write.mode("append").parquet(table)


def create_crash_table(spark, table: str, crashes: DataFrame) -> None:
    """Creates the table from a feed of report versions (highest version per crash, voids kept)."""
    latest_versions(crashes).select(*S.CRASHES.names).write.mode("error").parquet(table)


def merge_crash_versions(spark, table: str, batch: DataFrame) -> DataFrame:
    """Merges a batch of report versions into the existing table; returns the visible state."""
    held = read_crash_state(spark, table).select("CRASH_ID", F.col("REPORT_VERSION").alias("_held"))
    higher = latest_versions(batch).join(held, "CRASH_ID", "left").where("_held IS NULL OR REPORT_VERSION > _held")
    append_crash_versions(table, higher)
    return visible_crashes(read_crash_state(spark, table))


def compact_crash_table(spark, table: str, into: str) -> None:
    """Copies the table to the new folder ``into`` with one row per crash, when many merges have made it large."""
    create_crash_table(spark, into, read_crash_state(spark, table))


#: Crash attributes whose revision by a later report version is tracked.
REVISED_ATTRIBUTES = (
    "CRASH_TS", "RPT_CNTY_ID", "RPT_CITY_ID", "CRASH_SPEED_LIMIT", "WTHR_COND_ID", "LIGHT_COND_ID",
    "LATITUDE", "LONGITUDE",
)


def report_amendment_changes(crashes: DataFrame) -> DataFrame:
    """How often a report version changes each crash attribute from the version before it.

    Versions of a crash are ordered by ``REPORT_VERSION`` (copies count
    once); each later version is compared with the one just before it, NULL
    equal to NULL. One row per attribute: ``amendments`` = later versions
    compared, ``changed`` = those that changed the attribute, and their
    ratio. The window is partitioned by crash, so each crash's few versions
    are compared inside one task.
    """
    versions = crashes.select("CRASH_ID", "REPORT_VERSION", *REVISED_ATTRIBUTES).distinct()
    w = Window.partitionBy("CRASH_ID").orderBy("REPORT_VERSION")
    prev = versions.select(
        "CRASH_ID",
        "REPORT_VERSION",
        *[(~F.col(c).eqNullSafe(F.lag(c).over(w))).alias(c) for c in REVISED_ATTRIBUTES],
        F.lag("REPORT_VERSION").over(w).alias("_prev_version"),
    ).where(F.col("_prev_version").isNotNull())
    cells = prev.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("changed"))
                            for c in REVISED_ATTRIBUTES])).alias("cell")
    ).select("cell.*")
    return (
        cells.groupBy("attribute")
        .agg(F.count(F.lit(1)).alias("amendments"), F.count(F.when(F.col("changed"), 1)).alias("changed"))
        .withColumn("changed_share", F.col("changed") / F.col("amendments"))
    )


REPORT_AMENDMENT_CHANGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS attribute, COUNT(*) AS amendments,
       COUNT(*) FILTER (WHERE {c} IS DISTINCT FROM prev_{c}) AS changed,
       COUNT(*) FILTER (WHERE {c} IS DISTINCT FROM prev_{c}) / COUNT(*) AS changed_share
FROM (SELECT {c}, lag({c}) OVER (PARTITION BY CRASH_ID ORDER BY REPORT_VERSION) AS prev_{c},
             lag(REPORT_VERSION) OVER (PARTITION BY CRASH_ID ORDER BY REPORT_VERSION) AS prev_version
      FROM (SELECT DISTINCT CRASH_ID, REPORT_VERSION, {", ".join(REVISED_ATTRIBUTES)} FROM crashes))
WHERE prev_version IS NOT NULL"""
    for c in REVISED_ATTRIBUTES
)


def crash_state_history(crashes: DataFrame) -> DataFrame:
    """When each report version was in force: from its load until any higher version was loaded.

    A version that arrives after a higher one, or with it, was never in force. Voided versions end the one
    before them and give no row. ``valid_to`` is NULL for versions still in force.
    """
    higher = Window.partitionBy("CRASH_ID").orderBy(F.desc("REPORT_VERSION")).rowsBetween(Window.unboundedPreceding, -1)
    versions = crashes.dropDuplicates(["CRASH_ID", "REPORT_VERSION"]).withColumn("valid_to", F.min("LOAD_TS").over(higher))
    return versions.where(
        (F.col("RPT_STATUS") != S.VOIDED) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("LOAD_TS")))
    ).select(*[c for c in crashes.columns if c != "LOAD_TS"], F.col("LOAD_TS").alias("valid_from"), "valid_to")


CRASH_STATE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (CRASH_ID, REPORT_VERSION) * FROM crashes),
     h AS (SELECT *, (SELECT MIN(x.LOAD_TS) FROM v x WHERE x.CRASH_ID = v.CRASH_ID AND x.REPORT_VERSION > v.REPORT_VERSION) AS valid_to
           FROM v)
SELECT * EXCLUDE (LOAD_TS, valid_to), LOAD_TS AS valid_from, valid_to FROM h
WHERE RPT_STATUS <> 'VOIDED' AND (valid_to IS NULL OR valid_to > LOAD_TS)
"""


def crash_count_revisions(crashes: DataFrame) -> DataFrame:
    """Current crashes per month of the crash, as known at the end of every month in which reports were loaded.

    A version in force adds a crash from the month it was loaded and takes it away in the month a higher one was. These
    changes, summed per pair of months, are few; running totals over them fill the months between.
    """

    def month(column: str) -> F.Column:
        return F.year(utc_wall_clock(column)) * 12 + F.month(utc_wall_clock(column)) - 1

    in_force = crash_state_history(crashes).where("valid_from IS NOT NULL")
    changes = (
        in_force.select(
            utc_month("CRASH_TS").alias("crash_month"),
            F.inline(F.array(
                F.struct(month("valid_from").alias("from_month"), F.lit(1).alias("change")),
                F.struct(month("valid_to").alias("from_month"), F.lit(-1).alias("change")),
            )),
        )
        .where("from_month IS NOT NULL").groupBy("crash_month", "from_month").agg(F.sum("change").alias("change"))
    )
    by_month = Window.partitionBy("crash_month").orderBy("from_month")
    last = crashes.select(F.max(month("LOAD_TS"))).scalar()
    as_of = F.explode(F.sequence("from_month", F.coalesce("next_month", last + 1) - 1))
    return (
        changes.select("crash_month", "from_month", F.sum("change").over(by_month).alias("crashes"),
                       F.lead("from_month").over(by_month).alias("next_month"))
        .where("crashes > 0").select("crash_month", as_of.alias("as_of"), "crashes")
        .select("crash_month", F.format_string("%04d-%02d", F.floor(F.col("as_of") / 12), F.col("as_of") % 12 + 1).alias("as_of_month"),
                "crashes")
    )


CRASH_COUNT_REVISIONS_SQL = """
WITH m AS (SELECT unnest(generate_series(date_trunc('month', MIN(LOAD_TS AT TIME ZONE 'UTC')),
                                         date_trunc('month', MAX(LOAD_TS AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS s FROM crashes),
     k AS (SELECT s, CRASH_TS, RPT_STATUS, ROW_NUMBER() OVER (PARTITION BY s, CRASH_ID ORDER BY REPORT_VERSION DESC) AS pos
           FROM m JOIN crashes ON LOAD_TS AT TIME ZONE 'UTC' < s + INTERVAL 1 MONTH)
SELECT strftime(CRASH_TS AT TIME ZONE 'UTC', '%Y-%m') AS crash_month, strftime(s, '%Y-%m') AS as_of_month, COUNT(*) AS crashes
FROM k WHERE pos = 1 AND RPT_STATUS <> 'VOIDED' GROUP BY ALL
"""


def fatal_crash_hours(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Current crashes, and those in which someone was killed, per UTC weekday (1 = Monday) and hour."""
    hours = F.floor(F.unix_micros("CRASH_TS") / F.lit(3_600_000_000))
    killed = persons.where(F.col("PRSN_INJRY_SEV_ID") == S.KILLED).select("CRASH_ID", F.lit(1).alias("_fatal")).distinct()
    return (
        current_crashes(crashes)
        .select(
            "CRASH_ID",
            (F.pmod(F.floor(hours / 24) + 3, F.lit(7)) + 1).cast("int").alias("weekday"),  # 1970 began on a Thursday
            F.pmod(hours, F.lit(24)).cast("int").alias("hour"),
        )
        .join(killed, "CRASH_ID", "left")
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("crashes"), F.count("_fatal").alias("fatal_crashes"))
        .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes"))
    )


FATAL_CRASH_HOURS_SQL = f"""
SELECT CAST(isodow(CRASH_TS AT TIME ZONE 'UTC') AS INT) AS weekday, CAST(hour(CRASH_TS AT TIME ZONE 'UTC') AS INT) AS hour,
       COUNT(*) AS crashes, COUNT(*) FILTER (fatal) AS fatal_crashes, COUNT(*) FILTER (fatal) / COUNT(*) AS fatal_share
FROM (SELECT CRASH_TS, CRASH_ID IN (SELECT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS fatal
      FROM ({CURRENT_CRASHES_SQL}))
GROUP BY 1, 2
"""
