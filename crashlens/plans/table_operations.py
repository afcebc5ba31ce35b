"""Single table operations over the whole extract, each checkable on its own.

The analyses are built from a small set of DataFrame operations: projections,
filters, equi-joins, aggregations, windows, top-k and set difference. Each
function here applies one of them to the crash tables as a job of its own,
so that a change in Spark or in the data shows up at the operation that
moved. Each has an SQL statement of the same result next to it.

Joins pair a person with its own unit (same crash and unit number) and a
charge with its own person; they never pair every row of a crash with every
other, which the analyses count from per-crash counts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions.predicates import integer_reading, known, reads_as_integer, text_above
from crashlens.operators.ranking import (
    among_top,
    group_count,
    rank_slice,
    rank_within,
    sort_ranked,
    top_k,
    top_per_group,
)
from crashlens.plans.analyses import top_vehicle_states

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def project(units: DataFrame) -> DataFrame:
    """Keeps three named columns of every unit row."""
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID")


PROJECT_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units"


def derive_column(units: DataFrame) -> DataFrame:
    """Appends the casualty total (injuries plus deaths; NULL if either is NULL)."""
    return units.select(
        "CRASH_ID", "UNIT_NBR", (F.col("TOT_INJRY_CNT").cast("long") + F.col("DEATH_CNT")).alias("CASUALTIES")
    )


DERIVE_COLUMN_SQL = "SELECT CRASH_ID, UNIT_NBR, CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT AS CASUALTIES FROM units"


def rename_column(units: DataFrame) -> DataFrame:
    """Renames an aggregate: summed deaths per make as ``TOTAL_DEATHS``."""
    return units.groupBy("VEH_MAKE_ID").agg(F.sum("DEATH_CNT")).withColumnRenamed("sum(DEATH_CNT)", "TOTAL_DEATHS")


RENAME_COLUMN_SQL = "SELECT VEH_MAKE_ID, SUM(DEATH_CNT) AS TOTAL_DEATHS FROM units GROUP BY 1"


def drop_columns(charges: DataFrame) -> DataFrame:
    """Removes the citation number and the person number from charges."""
    return charges.drop("CITATION_NBR", "PRSN_NBR")


DROP_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, CHARGE FROM charges"


def filter_equal(persons: DataFrame) -> DataFrame:
    """Persons killed (exact label)."""
    return persons.where(F.col("PRSN_INJRY_SEV_ID") == S.KILLED).select(*PERSON_KEY)


FILTER_EQUAL_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED'"


def filter_not_equal(persons: DataFrame) -> DataFrame:
    """Persons whose gender is not ``FEMALE``; NULL gender drops out too."""
    return persons.where(F.col("PRSN_GNDR_ID") != S.FEMALE).select(*PERSON_KEY, "PRSN_GNDR_ID")


FILTER_NOT_EQUAL_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_GNDR_ID FROM persons WHERE PRSN_GNDR_ID <> 'FEMALE'"


def filter_above(persons: DataFrame, n: int = 1) -> DataFrame:
    """Persons whose death count exceeds ``n``."""
    return persons.where(F.col("DEATH_CNT") > n).select(*PERSON_KEY, "DEATH_CNT")


FILTER_ABOVE_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DEATH_CNT FROM persons WHERE DEATH_CNT > 1"


def filter_text_above(units: DataFrame) -> DataFrame:
    """Units whose first damage scale sorts after ``DAMAGED 4`` as text and is a level."""
    return units.where(text_above("VEH_DMAG_SCL_1_ID", S.DAMAGE_SCALE_THRESHOLD, S.DAMAGE_SCALE_NON_LEVELS)).select(
        *UNIT_KEY, "VEH_DMAG_SCL_1_ID"
    )


FILTER_TEXT_ABOVE_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID FROM units
WHERE VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')
"""


def filter_in(persons: DataFrame) -> DataFrame:
    """Persons holding a valid licence type."""
    return persons.where(F.col("DRVR_LIC_TYPE_ID").isin(list(S.VALID_LICENCE_TYPES))).select(
        *PERSON_KEY, "DRVR_LIC_TYPE_ID"
    )


FILTER_IN_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_TYPE_ID FROM persons
WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""


def filter_not_in(units: DataFrame) -> DataFrame:
    """Units with a known body style (sentinels and NULL excluded)."""
    return units.where(~F.col("VEH_BODY_STYL_ID").isin(list(S.UNKNOWN_BODY_STYLES))).select(
        *UNIT_KEY, "VEH_BODY_STYL_ID"
    )


FILTER_NOT_IN_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
"""


def filter_compound(units: DataFrame) -> DataFrame:
    """Insured units with either damage scale above level four, in three-valued logic."""
    above = [text_above(c, S.DAMAGE_SCALE_THRESHOLD, S.DAMAGE_SCALE_NON_LEVELS)
             for c in ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")]
    return units.where((F.col("FIN_RESP_TYPE_ID") == S.LIABILITY_INSURANCE) & (above[0] | above[1])).select(*UNIT_KEY)


FILTER_COMPOUND_SQL = """
SELECT CRASH_ID, UNIT_NBR FROM units
WHERE FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND ((VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
"""


def drop_nulls(persons: DataFrame) -> DataFrame:
    """Persons with a driver ZIP code."""
    return persons.select(*PERSON_KEY, "DRVR_ZIP").na.drop(subset=["DRVR_ZIP"])


DROP_NULLS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_ZIP FROM persons WHERE DRVR_ZIP IS NOT NULL"


def filter_non_integer(units: DataFrame) -> DataFrame:
    """Units whose licence state does not read as an integer (NULL included)."""
    return units.where(~reads_as_integer("VEH_LIC_STATE_ID")).select(*UNIT_KEY, "VEH_LIC_STATE_ID")


FILTER_NON_INTEGER_SQL = r"""
SELECT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units
WHERE NOT coalesce(regexp_matches(VEH_LIC_STATE_ID, '^[\t\n\x0B\f\r ]*[+-]?[0-9]+[\t\n\x0B\f\r ]*$')
                   AND TRY_CAST(trim(VEH_LIC_STATE_ID, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS INTEGER) IS NOT NULL,
                   false)
"""


def inner_join(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Each person with its own unit's make and body style (crash and unit number)."""
    return persons.select(*PERSON_KEY, "PRSN_INJRY_SEV_ID").join(
        units.select(*UNIT_KEY, "VEH_MAKE_ID", "VEH_BODY_STYL_ID"), UNIT_KEY, "inner"
    )


INNER_JOIN_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID, VEH_MAKE_ID, VEH_BODY_STYL_ID
FROM persons JOIN units USING (CRASH_ID, UNIT_NBR)
"""


def three_way_join(charges: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """Each charge with its person's licence type and its unit's make."""
    return (
        charges.select(*PERSON_KEY, "CHARGE")
        .join(persons.select(*PERSON_KEY, "DRVR_LIC_TYPE_ID"), PERSON_KEY)
        .join(units.select(*UNIT_KEY, "VEH_MAKE_ID"), UNIT_KEY)
        .select(*PERSON_KEY, "CHARGE", "DRVR_LIC_TYPE_ID", "VEH_MAKE_ID")
    )


THREE_WAY_JOIN_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE, DRVR_LIC_TYPE_ID, VEH_MAKE_ID
FROM charges JOIN persons USING (CRASH_ID, UNIT_NBR, PRSN_NBR) JOIN units USING (CRASH_ID, UNIT_NBR)
"""


def top_n_semi_join(units: DataFrame, n: int = 25) -> DataFrame:
    """Units whose licence state is among the ``n`` most common non-integer states."""
    return among_top(units, top_vehicle_states(units, n), "VEH_LIC_STATE_ID").select(*UNIT_KEY, "VEH_LIC_STATE_ID")


TOP_N_SEMI_JOIN_SQL = r"""
SELECT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units WHERE VEH_LIC_STATE_ID IN (
  SELECT VEH_LIC_STATE_ID FROM units
  WHERE NOT coalesce(regexp_matches(VEH_LIC_STATE_ID, '^[\t\n\x0B\f\r ]*[+-]?[0-9]+[\t\n\x0B\f\r ]*$')
                     AND TRY_CAST(trim(VEH_LIC_STATE_ID, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS INTEGER) IS NOT NULL,
                     false)
  GROUP BY 1 ORDER BY COUNT(*) DESC, 1 ASC NULLS LAST LIMIT 25)
"""


def row_count(units: DataFrame) -> DataFrame:
    """Number of unit rows."""
    return units.agg(F.count(F.lit(1)).alias("rows"))


ROW_COUNT_SQL = "SELECT COUNT(*) AS rows FROM units"


def group_count_by_state(persons: DataFrame) -> DataFrame:
    """Person rows per driver licence state; NULL is a group."""
    return group_count(persons, "DRVR_LIC_STATE_ID")


GROUP_COUNT_SQL = "SELECT DRVR_LIC_STATE_ID, COUNT(*) AS count FROM persons GROUP BY 1"


def pair_count(units: DataFrame) -> DataFrame:
    """Unit rows per body style and colour."""
    return group_count(units, ["VEH_BODY_STYL_ID", "VEH_COLOR_ID"])


PAIR_COUNT_SQL = "SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, COUNT(*) AS count FROM units GROUP BY 1, 2"


def group_sum(units: DataFrame) -> DataFrame:
    """Summed injury counts per make, NULLs skipped."""
    return units.groupBy("VEH_MAKE_ID").agg(F.sum("TOT_INJRY_CNT").alias("injuries"))


GROUP_SUM_SQL = "SELECT VEH_MAKE_ID, SUM(TOT_INJRY_CNT) AS injuries FROM units GROUP BY 1"


def distinct_keys(damages: DataFrame) -> DataFrame:
    """Distinct crash IDs with a damages entry."""
    return damages.select("CRASH_ID").distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT CRASH_ID FROM damages"


def distinct_count(damages: DataFrame) -> DataFrame:
    """Number of distinct crashes with a damages entry."""
    return damages.agg(F.count_distinct("CRASH_ID").alias("crashes"))


DISTINCT_COUNT_SQL = "SELECT COUNT(DISTINCT CRASH_ID) AS crashes FROM damages"


def rank_in_group(units: DataFrame) -> DataFrame:
    """Colours ranked within each body style by unit rows, ties by colour."""
    ranked = rank_within(group_count(units, ["VEH_BODY_STYL_ID", "VEH_COLOR_ID"]), "VEH_BODY_STYL_ID", "count",
                         "VEH_COLOR_ID")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


RANK_IN_GROUP_SQL = """
SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, COUNT(*) AS count,
       CAST(ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY COUNT(*) DESC, VEH_COLOR_ID ASC NULLS LAST) AS INTEGER) AS rank
FROM units GROUP BY 1, 2
"""


def top_per_group_colour(units: DataFrame) -> DataFrame:
    """The most common colour of each body style."""
    counted = group_count(units, ["VEH_BODY_STYL_ID", "VEH_COLOR_ID"])
    return top_per_group(counted, "VEH_BODY_STYL_ID", "count", "VEH_COLOR_ID", 1).select(
        "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "count"
    )


TOP_PER_GROUP_SQL = """
SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, count FROM (
  SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, COUNT(*) AS count,
         ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY COUNT(*) DESC, VEH_COLOR_ID ASC NULLS LAST) AS pos
  FROM units GROUP BY 1, 2) WHERE pos = 1
"""


def sort_desc(units: DataFrame) -> DataFrame:
    """Makes in descending order of unit rows, ties by make, NULL last."""
    return sort_ranked(group_count(units, "VEH_MAKE_ID"), "count", "VEH_MAKE_ID")


SORT_DESC_SQL = "SELECT VEH_MAKE_ID, COUNT(*) AS count FROM units GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST"


def top_k_makes(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` makes with most unit rows."""
    return top_k(group_count(units, "VEH_MAKE_ID"), "count", "VEH_MAKE_ID", k)


TOP_K_SQL = "SELECT VEH_MAKE_ID, COUNT(*) AS count FROM units GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10"


def top_one(persons: DataFrame) -> DataFrame:
    """The driver licence state with most person rows."""
    return top_k(group_count(persons, "DRVR_LIC_STATE_ID"), "count", "DRVR_LIC_STATE_ID", 1)


TOP_ONE_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(*) AS count FROM persons GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1
"""


def rank_slice_makes(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by unit rows."""
    return rank_slice(group_count(units, "VEH_MAKE_ID"), "count", "VEH_MAKE_ID", first, last)


RANK_SLICE_SQL = """
SELECT VEH_MAKE_ID, COUNT(*) AS count FROM units GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 3 OFFSET 2
"""


def except_distinct(units: DataFrame) -> DataFrame:
    """Known makes among the top five by rows but not among the top two (set difference)."""
    counted = group_count(units.where(known("VEH_MAKE_ID", [S.NA])), "VEH_MAKE_ID")
    return top_k(counted, "count", "VEH_MAKE_ID", 5).subtract(top_k(counted, "count", "VEH_MAKE_ID", 2))


EXCEPT_DISTINCT_SQL = """
(SELECT VEH_MAKE_ID, COUNT(*) AS count FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5)
EXCEPT
(SELECT VEH_MAKE_ID, COUNT(*) AS count FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 2)
"""


def text_contains(units: DataFrame) -> DataFrame:
    """Units whose first contributing factor mentions speed (case-sensitive)."""
    return units.where(F.col("CONTRIB_FACTR_1_ID").contains("SPEED")).select(*UNIT_KEY, "CONTRIB_FACTR_1_ID")


TEXT_CONTAINS_SQL = "SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID FROM units WHERE CONTRIB_FACTR_1_ID LIKE '%SPEED%'"


def add_columns(persons: DataFrame) -> DataFrame:
    """Injured plus killed count of each person row; NULL if either is NULL."""
    return persons.select(*PERSON_KEY, (F.col("TOT_INJRY_CNT").cast("long") + F.col("DEATH_CNT")).alias("hurt"))


ADD_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT AS hurt FROM persons"


def lenient_int_cast(units: DataFrame) -> DataFrame:
    """Licence state of every unit row read as an integer, NULL when it is not one."""
    return units.select(*UNIT_KEY, "VEH_LIC_STATE_ID", integer_reading("VEH_LIC_STATE_ID").alias("state_int"))


LENIENT_INT_CAST_SQL = r"""
SELECT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID,
       CASE WHEN regexp_matches(VEH_LIC_STATE_ID, '^[\t\n\x0B\f\r ]*[+-]?[0-9]+[\t\n\x0B\f\r ]*$')
            THEN TRY_CAST(trim(VEH_LIC_STATE_ID, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS INTEGER) END AS state_int
FROM units
"""


def dataset_load(tables: dict[str, DataFrame]) -> DataFrame:
    """Each loaded table with its row and column counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


DATASET_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows, {len(S.SCHEMAS[t].fields)} AS columns FROM {t}"
    for t in S.EXTRACT_TABLES
)
