"""Breakdowns of the extract by make, state, charge text, licence and crash.

These reports go beyond the ten fixed analyses but answer the same kind of
question over the same tables. Where a report says that exact repeated rows
count once, tables with a row key (units by crash and unit number, persons by
crash, unit and person number) are reduced to one row per key, since rows
sharing a key are copies; the other tables are reduced with ``distinct``.
Every reduction is an aggregation with a map-side partial step, so copies of
a hot key are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions.predicates import contains_in_any, integer_reading, known, normal_text
from crashlens.operators.ranking import group_count, top_k, top_per_group, with_rank
from crashlens.plans.analyses import casualties_per_make

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def distinct_units(units: DataFrame, *cols: str) -> DataFrame:
    """One row per unit (crash and unit number) with the key and ``cols`` (all columns if none).

    Rows sharing a unit key are copies, so the distinct projected rows are
    one per unit. ``distinct`` on the projection is a hash aggregation with
    a map-side step; de-duplicating by key alone would keep the other
    columns with a sort-based ``first`` aggregate instead.
    """
    return _distinct_on(units, UNIT_KEY, cols)


def distinct_persons(persons: DataFrame, *cols: str) -> DataFrame:
    """One row per person (crash, unit and person number) with the key and ``cols``."""
    return _distinct_on(persons, PERSON_KEY, cols)


def _distinct_on(df: DataFrame, key: tuple[str, ...], cols: tuple[str, ...]) -> DataFrame:
    if not cols:
        return df.distinct()
    return df.select(*key, *[c for c in cols if c not in key]).distinct()


# --- makes and states --------------------------------------------------------------------


def casualties_by_make(units: DataFrame) -> DataFrame:
    """Every known make with its summed injuries plus deaths and its rank."""
    ranked = with_rank(casualties_per_make(units), "TOTAL_CASUALTIES_AGG", "VEH_MAKE_ID")
    return ranked.select("VEH_MAKE_ID", "TOTAL_CASUALTIES_AGG", F.col("rank").cast("int").alias("rank"))


CASUALTIES_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(SUM(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_CASUALTIES_AGG,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(TOT_INJRY_CNT + DEATH_CNT) DESC NULLS LAST, VEH_MAKE_ID) AS INTEGER) AS rank
FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID
"""


def top_makes_per_state(units: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most common known makes within each vehicle licence state."""
    counts = group_count(units.where(known("VEH_MAKE_ID", [S.NA])), ["VEH_LIC_STATE_ID", "VEH_MAKE_ID"])
    ranked = top_per_group(counts, "VEH_LIC_STATE_ID", "count", "VEH_MAKE_ID", k)
    return ranked.select("VEH_LIC_STATE_ID", "VEH_MAKE_ID", "count", F.col("rank").cast("int").alias("rank"))


TOP_MAKES_PER_STATE_SQL = """
SELECT * FROM (
  SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, COUNT(*) AS count,
         CAST(ROW_NUMBER() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY COUNT(*) DESC, VEH_MAKE_ID) AS INTEGER) AS rank
  FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_LIC_STATE_ID, VEH_MAKE_ID) t
WHERE rank <= 3
"""


def makes_frequent_not_injurious(units: DataFrame, k: int = 10) -> DataFrame:
    """Makes among the ``k`` most common by unit rows but not among the ``k`` with most casualties."""
    common = top_k(group_count(units.where(known("VEH_MAKE_ID", [S.NA])), "VEH_MAKE_ID"), "count", "VEH_MAKE_ID", k)
    injurious = top_k(casualties_per_make(units), "TOTAL_CASUALTIES_AGG", "VEH_MAKE_ID", k)
    return common.select("VEH_MAKE_ID").join(F.broadcast(injurious.select("VEH_MAKE_ID")), "VEH_MAKE_ID", "left_anti")


MAKES_FREQUENT_NOT_INJURIOUS_SQL = """
SELECT VEH_MAKE_ID FROM (
  SELECT VEH_MAKE_ID FROM units WHERE VEH_MAKE_ID <> 'NA'
  GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 10)
EXCEPT
SELECT VEH_MAKE_ID FROM (
  SELECT VEH_MAKE_ID FROM units WHERE VEH_MAKE_ID <> 'NA'
  GROUP BY 1 ORDER BY SUM(TOT_INJRY_CNT + DEATH_CNT) DESC NULLS LAST, 1 LIMIT 10)
"""


def state_code_parse(units: DataFrame) -> DataFrame:
    """Every vehicle licence state value with its integer reading, if any, and its row count."""
    counts = group_count(units, "VEH_LIC_STATE_ID", "rows")
    return counts.select("VEH_LIC_STATE_ID", integer_reading("VEH_LIC_STATE_ID").alias("state_int"), "rows")


STATE_CODE_PARSE_SQL = r"""
SELECT VEH_LIC_STATE_ID,
       CASE WHEN regexp_matches(VEH_LIC_STATE_ID, '^[\t\n\x0B\f\r ]*[+-]?[0-9]+[\t\n\x0B\f\r ]*$')
            THEN TRY_CAST(trim(VEH_LIC_STATE_ID, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS INTEGER) END AS state_int,
       COUNT(*) AS rows
FROM units GROUP BY VEH_LIC_STATE_ID
"""


# --- free text ---------------------------------------------------------------------------

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_NORMAL_SQL = (
    "upper(regexp_replace(regexp_replace(COL, '^" + _WS + "+|" + _WS + "+$', '', 'g'), '" + _WS + "+', ' ', 'g'))"
)


def charge_text_counts(charges: DataFrame) -> DataFrame:
    """Charge texts grouped by their case- and spacing-insensitive form, with rows and raw variants."""
    normed = charges.select(normal_text("CHARGE").alias("charge_norm"), "CHARGE").where(
        F.col("charge_norm").isNotNull() & (F.col("charge_norm") != "")
    )
    return normed.groupBy("charge_norm").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("CHARGE").alias("variants")
    )


CHARGE_TEXT_COUNTS_SQL = f"""
SELECT charge_norm, COUNT(*) AS rows, COUNT(DISTINCT CHARGE) AS variants FROM (
  SELECT {_NORMAL_SQL.replace("COL", "CHARGE")} AS charge_norm, CHARGE FROM charges) t
WHERE charge_norm IS NOT NULL AND charge_norm <> '' GROUP BY charge_norm
"""


def damaged_property_counts(damages: DataFrame) -> DataFrame:
    """Damaged-property texts grouped by their normal form, with entries and crashes."""
    normed = damages.select(normal_text("DAMAGED_PROPERTY").alias("property_norm"), "CRASH_ID").where(
        F.col("property_norm").isNotNull() & (F.col("property_norm") != "")
    )
    return normed.groupBy("property_norm").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("CRASH_ID").alias("crashes")
    )


DAMAGED_PROPERTY_COUNTS_SQL = f"""
SELECT property_norm, COUNT(*) AS rows, COUNT(DISTINCT CRASH_ID) AS crashes FROM (
  SELECT {_NORMAL_SQL.replace("COL", "DAMAGED_PROPERTY")} AS property_norm, CRASH_ID FROM damages) t
WHERE property_norm IS NOT NULL AND property_norm <> '' GROUP BY property_norm
"""


def _is_speeding(col: str = "CHARGE", needle: str = "SPEED"):
    return F.upper(F.col(col)).contains(needle)


def speeding_charge_share_by_state(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Share of speeding-related charges per driver licence state of the charged person."""
    charged = charges.where(F.col("CHARGE").isNotNull()).distinct()
    people = distinct_persons(persons, "DRVR_LIC_STATE_ID")
    joined = charged.join(people, list(PERSON_KEY))
    return (
        joined.groupBy("DRVR_LIC_STATE_ID")
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.count(F.when(_is_speeding(), 1)).alias("speeding"),
        )
        .withColumn("share", F.col("speeding") / F.col("charges"))
    )


SPEEDING_CHARGE_SHARE_BY_STATE_SQL = """
WITH c AS (SELECT DISTINCT * FROM charges WHERE CHARGE IS NOT NULL),
     p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID FROM persons)
SELECT DRVR_LIC_STATE_ID, COUNT(*) AS charges,
       COUNT(*) FILTER (WHERE upper(CHARGE) LIKE '%SPEED%') AS speeding,
       COUNT(*) FILTER (WHERE upper(CHARGE) LIKE '%SPEED%') / COUNT(*) AS share
FROM c JOIN p USING (CRASH_ID, UNIT_NBR, PRSN_NBR) GROUP BY DRVR_LIC_STATE_ID
"""


# --- licences, persons and crashes -------------------------------------------------------


def licence_condition_counts(endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Drivers (crash and unit) holding each licence endorsement and each restriction."""

    def drivers_per_value(df: DataFrame, kind: str, col: str) -> DataFrame:
        held = df.where(F.col(col).isNotNull()).select("CRASH_ID", "UNIT_NBR", F.col(col).alias("value")).distinct()
        return held.groupBy("value").agg(F.count(F.lit(1)).alias("drivers")).select(
            F.lit(kind).alias("kind"), "value", "drivers"
        )

    return drivers_per_value(endorsements, "endorsement", "DRVR_LIC_ENDORS_ID").unionByName(
        drivers_per_value(restrictions, "restriction", "DRVR_LIC_RESTRIC_ID")
    )


LICENCE_CONDITION_COUNTS_SQL = """
SELECT 'endorsement' AS kind, DRVR_LIC_ENDORS_ID AS value, COUNT(DISTINCT (CRASH_ID, UNIT_NBR)) AS drivers
FROM endorsements WHERE DRVR_LIC_ENDORS_ID IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'restriction', DRVR_LIC_RESTRIC_ID, COUNT(DISTINCT (CRASH_ID, UNIT_NBR))
FROM restrictions WHERE DRVR_LIC_RESTRIC_ID IS NOT NULL GROUP BY 2
"""


def alcohol_fatality_by_age_band(persons: DataFrame, units: DataFrame, max_age: int = 110) -> DataFrame:
    """Fatality rate of persons by ten-year age band and alcohol involvement."""
    people = distinct_persons(persons, "PRSN_AGE", "PRSN_ALC_RSLT_ID", "PRSN_INJRY_SEV_ID")
    vehicles = distinct_units(units, "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID").select(
        *UNIT_KEY,
        contains_in_any(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], "ALCOHOL").alias("_unit_alcohol"),
    )
    age = F.col("PRSN_AGE")
    joined = people.join(vehicles, list(UNIT_KEY), "left").select(
        F.when(age.isNotNull() & (age != 0) & (age <= max_age), F.floor(age / 10).cast("int") * 10).alias("age_band"),
        ((F.col("PRSN_ALC_RSLT_ID") == "POSITIVE") | F.col("_unit_alcohol")).alias("_alc"),
        (F.col("PRSN_INJRY_SEV_ID") == S.KILLED).alias("_killed"),
    )
    return (
        joined.withColumn("alcohol", F.coalesce(F.col("_alc"), F.lit(False)))
        .groupBy("age_band", "alcohol")
        .agg(F.count(F.lit(1)).alias("persons"), F.count(F.when(F.col("_killed"), 1)).alias("killed"))
        .withColumn("fatality_rate", F.col("killed") / F.col("persons"))
    )


ALCOHOL_FATALITY_BY_AGE_BAND_SQL = """
WITH p AS (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR, PRSN_NBR) * FROM persons),
     u AS (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR) CRASH_ID, UNIT_NBR,
                  coalesce(CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%', false) OR coalesce(CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%', false) AS ua
           FROM units),
     j AS (SELECT CASE WHEN PRSN_AGE IS NOT NULL AND PRSN_AGE <> 0 AND PRSN_AGE <= 110
                       THEN CAST(floor(PRSN_AGE / 10) AS INTEGER) * 10 END AS age_band,
                  coalesce(PRSN_ALC_RSLT_ID = 'POSITIVE' OR ua, false) AS alcohol,
                  PRSN_INJRY_SEV_ID = 'KILLED' AS killed
           FROM p LEFT JOIN u USING (CRASH_ID, UNIT_NBR))
SELECT age_band, alcohol, COUNT(*) AS persons, COUNT(*) FILTER (WHERE killed) AS killed,
       COUNT(*) FILTER (WHERE killed) / COUNT(*) AS fatality_rate
FROM j GROUP BY age_band, alcohol
"""


def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash with its vehicle, person, fatality, charge and damage counts.

    Each table is aggregated per crash on its own; the four aggregates are
    all hash-partitioned on ``CRASH_ID`` and meet without another shuffle.
    """
    u = distinct_units(units, "DEATH_CNT", "VEH_HNR_FL").groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(F.coalesce(F.col("DEATH_CNT").cast("long"), F.lit(0))).alias("unit_deaths"),
        F.max(F.coalesce(F.col("VEH_HNR_FL") == S.HIT_AND_RUN_FLAG, F.lit(False))).alias("hit_and_run"),
    )
    p = distinct_persons(persons, "PRSN_INJRY_SEV_ID").groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("PRSN_INJRY_SEV_ID") == S.KILLED, 1)).alias("persons_killed"),
    )
    c = charges.where(F.col("CHARGE").isNotNull()).distinct().groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("charges"), F.count(F.when(_is_speeding(), 1)).alias("speeding_charges")
    )
    d = damages.distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("damage_entries"))
    zero = F.lit(0).cast("long")
    return (
        u.join(p, "CRASH_ID", "full")
        .join(c, "CRASH_ID", "left")
        .join(d, "CRASH_ID", "left")
        .select(
            "CRASH_ID",
            F.coalesce("units", zero).alias("units"),
            F.coalesce("persons", zero).alias("persons"),
            F.coalesce("persons_killed", zero).alias("persons_killed"),
            F.coalesce("unit_deaths", zero).alias("unit_deaths"),
            F.coalesce("charges", zero).alias("charges"),
            F.coalesce("speeding_charges", zero).alias("speeding_charges"),
            F.coalesce("damage_entries", zero).alias("damage_entries"),
            F.coalesce("hit_and_run", F.lit(False)).alias("hit_and_run"),
        )
    )


CRASH_SUMMARY_SQL = """
WITH u AS (SELECT CRASH_ID, COUNT(*) AS units, SUM(coalesce(DEATH_CNT, 0)) AS unit_deaths,
                  bool_or(coalesce(VEH_HNR_FL = 'Y', false)) AS hit_and_run
           FROM (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR) * FROM units) GROUP BY CRASH_ID),
     p AS (SELECT CRASH_ID, COUNT(*) AS persons, COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS persons_killed
           FROM (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR, PRSN_NBR) * FROM persons) GROUP BY CRASH_ID),
     c AS (SELECT CRASH_ID, COUNT(*) AS charges, COUNT(*) FILTER (WHERE upper(CHARGE) LIKE '%SPEED%') AS speeding_charges
           FROM (SELECT DISTINCT * FROM charges WHERE CHARGE IS NOT NULL) GROUP BY CRASH_ID),
     d AS (SELECT CRASH_ID, COUNT(*) AS damage_entries FROM (SELECT DISTINCT * FROM damages) GROUP BY CRASH_ID)
SELECT coalesce(u.CRASH_ID, p.CRASH_ID) AS CRASH_ID,
       coalesce(units, 0) AS units, coalesce(persons, 0) AS persons, coalesce(persons_killed, 0) AS persons_killed,
       CAST(coalesce(unit_deaths, 0) AS BIGINT) AS unit_deaths, coalesce(charges, 0) AS charges,
       coalesce(speeding_charges, 0) AS speeding_charges, coalesce(damage_entries, 0) AS damage_entries,
       coalesce(hit_and_run, false) AS hit_and_run
FROM u FULL JOIN p ON u.CRASH_ID = p.CRASH_ID
LEFT JOIN c ON c.CRASH_ID = coalesce(u.CRASH_ID, p.CRASH_ID)
LEFT JOIN d ON d.CRASH_ID = coalesce(u.CRASH_ID, p.CRASH_ID)
"""


def unit_driver_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Each vehicle with its own primary persons; vehicles without a person keep one row."""
    u = distinct_units(units, "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_HNR_FL")
    p = distinct_persons(persons, "PRSN_INJRY_SEV_ID", "PRSN_GNDR_ID", "DRVR_LIC_TYPE_ID")
    return u.join(p, list(UNIT_KEY), "left")


UNIT_DRIVER_PAIRS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID, VEH_HNR_FL,
       PRSN_NBR, PRSN_INJRY_SEV_ID, PRSN_GNDR_ID, DRVR_LIC_TYPE_ID
FROM (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR) * FROM units) u
LEFT JOIN (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR, PRSN_NBR) * FROM persons) p USING (CRASH_ID, UNIT_NBR)
"""


def distinct_crashes_per_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL crash IDs and rows of each table."""
    parts = [
        df.agg(F.count_distinct("CRASH_ID").alias("crashes"), F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "crashes", "rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


DISTINCT_CRASHES_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(DISTINCT CRASH_ID) AS crashes, COUNT(*) AS rows FROM {t}"
    for t in S.ALL_CRASH_TABLES
)


def pileup_crashes(units: DataFrame, persons: DataFrame, min_units: int = 10) -> DataFrame:
    """Crashes with at least ``min_units`` distinct units, with row, unit and pair counts."""
    u = units.groupBy("CRASH_ID").agg(
        F.count_distinct("UNIT_NBR").alias("units"), F.count(F.lit(1)).alias("unit_rows")
    ).where(F.col("units") >= min_units)
    p = persons.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("person_rows"))
    return u.join(p, "CRASH_ID", "left").select(
        "CRASH_ID",
        "units",
        "unit_rows",
        F.coalesce("person_rows", F.lit(0).cast("long")).alias("person_rows"),
        (F.col("unit_rows") * F.coalesce("person_rows", F.lit(0).cast("long"))).alias("pairs"),
    )


PILEUP_CRASHES_SQL = """
WITH u AS (SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS units, COUNT(*) AS unit_rows FROM units GROUP BY CRASH_ID),
     p AS (SELECT CRASH_ID, COUNT(*) AS person_rows FROM persons GROUP BY CRASH_ID)
SELECT CRASH_ID, units, unit_rows, coalesce(person_rows, 0) AS person_rows, unit_rows * coalesce(person_rows, 0) AS pairs
FROM u LEFT JOIN p USING (CRASH_ID) WHERE units >= 10
"""


def vin_repeat_history(units: DataFrame, min_crashes: int = 2) -> DataFrame:
    """VINs seen in at least ``min_crashes`` distinct crashes, with crash and make counts."""
    return (
        units.where(F.col("VIN").isNotNull())
        .groupBy("VIN")
        .agg(F.count_distinct("CRASH_ID").alias("crashes"), F.count_distinct("VEH_MAKE_ID").alias("makes"))
        .where(F.col("crashes") >= min_crashes)
    )


VIN_REPEAT_HISTORY_SQL = """
SELECT VIN, COUNT(DISTINCT CRASH_ID) AS crashes, COUNT(DISTINCT VEH_MAKE_ID) AS makes
FROM units WHERE VIN IS NOT NULL GROUP BY VIN HAVING COUNT(DISTINCT CRASH_ID) >= 2
"""
