"""The report's questions answered as worded, at crash and vehicle level.

The fixed analyses count rows and unit-person pairs; these versions count
what the questions name: crashes, or vehicles each counted once, with a
person tied to its own unit by crash and unit number. Exact repeated rows
count once. Membership questions ("crashes with ...", "without ...") are
semi- and anti-joins on ``CRASH_ID`` over reduced key sets, never joins of
whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions.predicates import WHITE_SPACE_CLASS, contains_in_any, damage_level
from crashlens.operators.pairs import spread
from crashlens.operators.ranking import sort_ranked, top_k
from crashlens.plans.breakdowns import PERSON_KEY, UNIT_KEY, distinct_units


def males_killed_crashes(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Crashes in which more than ``more_than`` distinct male persons were killed."""
    killed = persons.where((F.col("PRSN_GNDR_ID") == S.MALE) & (F.col("PRSN_INJRY_SEV_ID") == S.KILLED))
    per_crash = killed.select(*PERSON_KEY).distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("males_killed"))
    return per_crash.where(F.col("males_killed") > more_than)


MALES_KILLED_CRASHES_SQL = """
SELECT CRASH_ID, COUNT(*) AS males_killed FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons
  WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED')
GROUP BY CRASH_ID HAVING COUNT(*) > 2
"""


def two_wheeler_crashes(units: DataFrame, needle: str = "MOTORCYCLE") -> DataFrame:
    """Crashes with at least one two-wheeler, with their number of distinct two-wheeler units."""
    bikes = units.where(F.col("VEH_BODY_STYL_ID").contains(needle)).select(*UNIT_KEY).distinct()
    return bikes.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("two_wheelers"))


TWO_WHEELER_CRASHES_SQL = """
SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS two_wheelers FROM units
WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%' GROUP BY CRASH_ID
"""


def licensed_unit_keys(persons: DataFrame) -> DataFrame:
    """Units (crash and unit number) having a person with a valid licence type."""
    return persons.where(F.col("DRVR_LIC_TYPE_ID").isin(list(S.VALID_LICENCE_TYPES))).select(*UNIT_KEY)


def hit_and_run_licensed_units(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Hit-and-run vehicles whose own driver held a valid licence type, each once."""
    hnr = units.where(F.col("VEH_HNR_FL") == S.HIT_AND_RUN_FLAG).select(*UNIT_KEY).distinct()
    return spread(hnr, *UNIT_KEY).join(spread(licensed_unit_keys(persons), *UNIT_KEY), list(UNIT_KEY), "left_semi")


HIT_AND_RUN_LICENSED_UNITS_SQL = """
SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units u WHERE VEH_HNR_FL = 'Y' AND EXISTS (
  SELECT 1 FROM persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
"""


def no_female_crash_states(persons: DataFrame) -> DataFrame:
    """Driver licence states ranked by crashes in which no female person was involved."""
    with_female = persons.where(F.col("PRSN_GNDR_ID") == S.FEMALE).select("CRASH_ID")
    states = persons.select("CRASH_ID", "DRVR_LIC_STATE_ID").distinct()
    qualifying = states.join(with_female, "CRASH_ID", "left_anti")
    counts = qualifying.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("crashes"))
    return sort_ranked(counts, "crashes", "DRVR_LIC_STATE_ID")


NO_FEMALE_CRASH_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(DISTINCT CRASH_ID) AS crashes FROM persons p
WHERE NOT EXISTS (SELECT 1 FROM persons f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID ORDER BY crashes DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
"""


def alcohol_crash_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIP codes by distinct crashes with alcohol as a contributing factor."""
    alcohol = units.where(contains_in_any(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], "ALCOHOL")).select("CRASH_ID")
    zips = persons.where(F.col("DRVR_ZIP").isNotNull()).select("CRASH_ID", "DRVR_ZIP").distinct()
    counts = zips.join(alcohol, "CRASH_ID", "left_semi").groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crashes"))
    return top_k(counts, "crashes", "DRVR_ZIP", k)


ALCOHOL_CRASH_ZIPS_SQL = """
SELECT DRVR_ZIP, COUNT(DISTINCT CRASH_ID) AS crashes FROM persons
WHERE DRVR_ZIP IS NOT NULL AND CRASH_ID IN (
  SELECT CRASH_ID FROM units WHERE CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%')
GROUP BY DRVR_ZIP ORDER BY crashes DESC, DRVR_ZIP ASC NULLS LAST LIMIT 5
"""


def reports_damage(col: str = "DAMAGED_PROPERTY"):
    """True when a damaged-property entry names real damage (not NULL, ``NONE`` or ``N/A``)."""
    ws = WHITE_SPACE_CLASS
    cleaned = F.upper(F.regexp_replace(F.col(col), f"^{ws}+|{ws}+$", ""))
    return F.col(col).isNotNull() & ~cleaned.isin("NONE", "N/A")


def no_property_high_damage_crashes(damages: DataFrame, units: DataFrame, above: int = 4) -> DataFrame:
    """Crashes with an insured vehicle damaged above level ``above`` and no damaged property."""
    level_1, level_2 = damage_level("VEH_DMAG_SCL_1_ID"), damage_level("VEH_DMAG_SCL_2_ID")
    insured = units.where(
        F.col("FIN_RESP_TYPE_ID").contains("INSURANCE")
        & (F.coalesce(level_1 > above, F.lit(False)) | F.coalesce(level_2 > above, F.lit(False)))
    ).select("CRASH_ID").distinct()
    damaged = damages.where(reports_damage()).select("CRASH_ID")
    return insured.join(damaged, "CRASH_ID", "left_anti")


NO_PROPERTY_HIGH_DAMAGE_CRASHES_SQL = r"""
SELECT DISTINCT CRASH_ID FROM units
WHERE FIN_RESP_TYPE_ID LIKE '%INSURANCE%'
  AND (coalesce(TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)', 1), '') AS INTEGER) > 4, false)
    OR coalesce(TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_2_ID, '^DAMAGED ([0-9]+)', 1), '') AS INTEGER) > 4, false))
  AND CRASH_ID NOT IN (
    SELECT CRASH_ID FROM damages WHERE DAMAGED_PROPERTY IS NOT NULL
      AND upper(regexp_replace(DAMAGED_PROPERTY, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
          NOT IN ('NONE', 'N/A'))
"""


def offence_states_top25(charges: DataFrame, units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` vehicle licence states with the most distinct charges against people in their vehicles."""
    charged = charges.where(F.col("CHARGE").isNotNull()).distinct().select(*UNIT_KEY)
    vehicles = distinct_units(units, "VEH_LIC_STATE_ID")
    counts = charged.join(vehicles, list(UNIT_KEY)).groupBy("VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("offences"))
    return top_k(counts, "offences", "VEH_LIC_STATE_ID", k)


OFFENCE_STATES_TOP25_SQL = """
SELECT VEH_LIC_STATE_ID, COUNT(*) AS offences
FROM (SELECT DISTINCT * FROM charges WHERE CHARGE IS NOT NULL) c
JOIN (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR) CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units) u USING (CRASH_ID, UNIT_NBR)
GROUP BY VEH_LIC_STATE_ID ORDER BY offences DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
"""
