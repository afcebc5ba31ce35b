"""The ten crash-report analyses, as lazy DataFrame functions.

Each function takes already loaded tables and returns a lazy DataFrame;
nothing runs until the caller writes or collects. Thresholds, labels and the
sizes of top lists are keyword arguments with the report's defaults.

The analyses keep the report's established semantics on purpose:

* tables are paired on ``CRASH_ID`` alone, so a person is paired with every
  vehicle of the crash and counts after a pairing are pair counts;
* every row counts, repeated rows included;
* text comparisons are exact, case-sensitive and untrimmed;
* rankings break ties by key ascending with NULL last.

Pair counts are computed from per-crash counts (``operators.pairs``), never
by materialising the pairs, so pile-up crashes cannot blow up a join task.

Each ``*_SQL`` constant states the same result in SQL over tables registered
under their names; the test suite checks the DataFrame functions against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions.predicates import contains_in_any, known, reads_as_integer, text_above
from crashlens.operators.pairs import combination_count, per_key_counts, repeat_rows
from crashlens.operators.ranking import among_top, group_count, rank_slice, sort_ranked, top_k, top_per_group


# --- persons and units on their own -------------------------------------------------------


def male_fatalities(persons: DataFrame, min_deaths: int = 2) -> DataFrame:
    """Male person rows whose own death count exceeds ``min_deaths``.

    Each row is tested on its own, never summed per crash.
    """
    return persons.where((F.col("PRSN_GNDR_ID") == S.MALE) & (F.col("DEATH_CNT") > min_deaths))


MALE_FATALITIES_SQL = """
SELECT * FROM persons WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
"""


def two_wheelers(units: DataFrame, needle: str = "MOTORCYCLE") -> DataFrame:
    """Unit rows whose body style contains ``needle`` (case-sensitive)."""
    return units.where(F.col("VEH_BODY_STYL_ID").contains(needle))


TWO_WHEELERS_SQL = """
SELECT * FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
"""


def non_female_states(persons: DataFrame) -> DataFrame:
    """Non-female person rows per driver licence state, all states in rank order.

    NULL gender is dropped with ``FEMALE``; a NULL or sentinel state is an
    ordinary group and can come first.
    """
    kept = persons.where(F.col("PRSN_GNDR_ID") != S.FEMALE)
    return sort_ranked(group_count(kept, "DRVR_LIC_STATE_ID"), "count", "DRVR_LIC_STATE_ID")


NON_FEMALE_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(*) AS count FROM persons WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
"""


def casualties_per_make(units: DataFrame) -> DataFrame:
    """Summed ``TOT_INJRY_CNT + DEATH_CNT`` per known make.

    A row with either count NULL adds nothing; a make whose rows all have a
    NULL gets NULL.
    """
    casualties = F.col("TOT_INJRY_CNT").cast("long") + F.col("DEATH_CNT").cast("long")
    return (
        units.where(known("VEH_MAKE_ID", [S.NA]))
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(casualties).alias("TOTAL_CASUALTIES_AGG"))
    )


def casualty_makes_ranked(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by summed injuries plus deaths."""
    return rank_slice(casualties_per_make(units), "TOTAL_CASUALTIES_AGG", "VEH_MAKE_ID", first, last)


CASUALTY_MAKES_3_TO_5_SQL = """
SELECT VEH_MAKE_ID, CAST(SUM(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_CASUALTIES_AGG
FROM units WHERE VEH_MAKE_ID <> 'NA'
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST LIMIT 3 OFFSET 2
"""


def top_vehicle_states(units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` vehicle licence states with most unit rows.

    Values that read as an integer (``'98'``) are ignored; NULL and sentinels
    such as ``NA`` are ordinary states.
    """
    kept = units.where(~reads_as_integer("VEH_LIC_STATE_ID"))
    return top_k(group_count(kept, "VEH_LIC_STATE_ID"), "count", "VEH_LIC_STATE_ID", k)


TOP_VEHICLE_STATES_SQL = r"""
SELECT VEH_LIC_STATE_ID, COUNT(*) AS count FROM units
WHERE NOT coalesce(regexp_matches(VEH_LIC_STATE_ID, '^[\t\n\x0B\f\r ]*[+-]?[0-9]+[\t\n\x0B\f\r ]*$')
                   AND TRY_CAST(trim(VEH_LIC_STATE_ID, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS INTEGER) IS NOT NULL,
                   false)
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 25
"""


def top_vehicle_colors(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicle colours with most unit rows, NULL and ``NA`` excluded."""
    kept = units.where(known("VEH_COLOR_ID", [S.NA]))
    return top_k(group_count(kept, "VEH_COLOR_ID"), "count", "VEH_COLOR_ID", k)


TOP_VEHICLE_COLORS_SQL = """
SELECT VEH_COLOR_ID, COUNT(*) AS count FROM units WHERE VEH_COLOR_ID <> 'NA'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
"""


# --- units paired with persons on the crash ------------------------------------------------


def _licensed(persons: DataFrame) -> DataFrame:
    return persons.where(F.col("DRVR_LIC_TYPE_ID").isin(list(S.VALID_LICENCE_TYPES)))


def fatal_no_airbag_makes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top makes by unit-person pairs where the person was killed with no airbag deployed."""
    dead = persons.where((F.col("PRSN_INJRY_SEV_ID") == S.KILLED) & (F.col("PRSN_AIRBAG_ID") == S.AIRBAG_NOT_DEPLOYED))
    makes = units.where(known("VEH_MAKE_ID", [S.NA]))
    counts = combination_count([(dead, ()), (makes, ("VEH_MAKE_ID",))], by=["VEH_MAKE_ID"])
    return top_k(counts, "count", "VEH_MAKE_ID", k)


FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT VEH_MAKE_ID, COUNT(*) AS count FROM units JOIN persons USING (CRASH_ID)
WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND VEH_MAKE_ID <> 'NA'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""


def licensed_hit_and_run(units: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per pair of a hit-and-run unit and a validly licensed person of its crash.

    The rows are emitted from per-crash counts: the unit side contributes
    only its flag, so a crash's pairs are its hit-and-run unit count times
    the count of each licence type among its persons.
    """
    hnr = per_key_counts(units.where(F.col("VEH_HNR_FL") == S.HIT_AND_RUN_FLAG), (), "_u")
    lic = per_key_counts(_licensed(persons), ("DRVR_LIC_TYPE_ID",), "_p")
    counted = lic.join(hnr, "CRASH_ID").select(
        "CRASH_ID",
        F.lit(S.HIT_AND_RUN_FLAG).alias("VEH_HNR_FL"),
        "DRVR_LIC_TYPE_ID",
        (F.col("_u") * F.col("_p")).alias("_pairs"),
    )
    return repeat_rows(counted, "_pairs")


LICENSED_HIT_AND_RUN_SQL = """
SELECT CRASH_ID, VEH_HNR_FL, DRVR_LIC_TYPE_ID FROM units JOIN persons USING (CRASH_ID)
WHERE VEH_HNR_FL = 'Y' AND DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""


def _known_body_ethnicity_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    bodies = units.where(known("VEH_BODY_STYL_ID", S.UNKNOWN_BODY_STYLES))
    ethnicities = persons.where(known("PRSN_ETHNICITY_ID", S.UNKNOWN_ETHNICITIES))
    return combination_count(
        [(ethnicities, ("PRSN_ETHNICITY_ID",)), (bodies, ("VEH_BODY_STYL_ID",))],
        by=["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"],
    )


def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each known body style, the known ethnicity with most unit-person pairs."""
    pairs = _known_body_ethnicity_pairs(units, persons)
    return (
        top_per_group(pairs, "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID", k=1)
        .select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
        .orderBy("VEH_BODY_STYL_ID")
    )


TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID,
         ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY COUNT(*) DESC, PRSN_ETHNICITY_ID) AS pos
  FROM units JOIN persons USING (CRASH_ID)
  WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID) ranked
WHERE pos = 1 ORDER BY 1
"""


def body_style_ethnicity_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Pair counts of every known body style and known ethnicity, ranked within the style."""
    from crashlens.operators.ranking import rank_within

    pairs = _known_body_ethnicity_pairs(units, persons)
    return rank_within(pairs, "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count", F.col("rank").cast("int").alias("rank")
    )


BODY_STYLE_ETHNICITY_COUNTS_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, COUNT(*) AS count,
       CAST(ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY COUNT(*) DESC, PRSN_ETHNICITY_ID) AS INTEGER) AS rank
FROM units JOIN persons USING (CRASH_ID)
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
  AND PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID
"""


def _alcohol_units(units: DataFrame, needle: str = "ALCOHOL") -> DataFrame:
    return units.where(contains_in_any(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], needle))


def alcohol_zip_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit-person pairs per driver ZIP where the unit's contributing factor mentions alcohol."""
    zips = persons.where(F.col("DRVR_ZIP").isNotNull())
    return combination_count([(_alcohol_units(units), ()), (zips, ("DRVR_ZIP",))], by=["DRVR_ZIP"])


def alcohol_zip_codes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIP codes by alcohol-related unit-person pairs."""
    return top_k(alcohol_zip_counts(units, persons), "count", "DRVR_ZIP", k)


ALCOHOL_ZIP_CODES_SQL = """
SELECT DRVR_ZIP, COUNT(*) AS count FROM units JOIN persons USING (CRASH_ID)
WHERE DRVR_ZIP IS NOT NULL AND (CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%')
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""


# --- damages paired with units ---------------------------------------------------------


def _insured_high_damage_units(units: DataFrame) -> DataFrame:
    above = [
        text_above(c, S.DAMAGE_SCALE_THRESHOLD, S.DAMAGE_SCALE_NON_LEVELS)
        for c in ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")
    ]
    return units.where(
        (F.col("FIN_RESP_TYPE_ID") == S.LIABILITY_INSURANCE)
        & (F.coalesce(above[0], F.lit(False)) | F.coalesce(above[1], F.lit(False)))
    )


def insured_damage_rows(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Damage-unit pairs with no damaged property, liability insurance and damage above level four.

    The damages side only contributes its ``'NONE'`` label, so each
    qualifying unit row is repeated once per ``'NONE'`` entry of its crash.
    """
    none_rows = per_key_counts(damages.where(F.col("DAMAGED_PROPERTY") == S.NO_DAMAGE_PROPERTY), (), "_d")
    unit_cols = [c for c in units.columns if c != "CRASH_ID"]
    joined = _insured_high_damage_units(units).join(none_rows, "CRASH_ID").select(
        "CRASH_ID", F.lit(S.NO_DAMAGE_PROPERTY).alias("DAMAGED_PROPERTY"), *unit_cols, "_d"
    )
    return repeat_rows(joined, "_d")


INSURED_DAMAGE_ROWS_SQL = """
SELECT * FROM damages JOIN units USING (CRASH_ID)
WHERE DAMAGED_PROPERTY = 'NONE' AND FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND ((VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
"""


def insured_damage_crashes(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct crash IDs among the insured damage pairs.

    A crash has such a pair exactly when it has a ``'NONE'`` damages row and
    a qualifying unit, so two semi-joins on distinct crash IDs suffice.
    """
    none_crashes = damages.where(F.col("DAMAGED_PROPERTY") == S.NO_DAMAGE_PROPERTY).select("CRASH_ID")
    qualifying = _insured_high_damage_units(units).select("CRASH_ID").distinct()
    return qualifying.join(none_crashes, "CRASH_ID", "left_semi")


INSURED_DAMAGE_CRASHES_SQL = f"""
SELECT DISTINCT CRASH_ID FROM ({INSURED_DAMAGE_ROWS_SQL}) pairs
"""


# --- charges, persons and units on the crash -------------------------------------------


def speeding_makes(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    k: int = 5,
    n_states: int = 25,
    n_colors: int = 10,
    needle: str = "SPEED",
) -> DataFrame:
    """Top makes by charge-person-unit triples of one crash.

    The charge contains ``needle``, the person holds a valid licence type and
    the unit's licence state and colour are among the most common ones. The
    two top lists are bounded (``n_states`` and ``n_colors`` rows) and so are
    broadcast into semi-joins inside the same lazy plan.
    """
    speeding = charges.where(F.col("CHARGE").contains(needle))
    popular = among_top(among_top(units, top_vehicle_states(units, n_states), "VEH_LIC_STATE_ID"),
                        top_vehicle_colors(units, n_colors), "VEH_COLOR_ID")
    counts = combination_count(
        [(speeding, ()), (_licensed(persons), ()), (popular, ("VEH_MAKE_ID",))], by=["VEH_MAKE_ID"]
    )
    return top_k(counts, "count", "VEH_MAKE_ID", k)


SPEEDING_MAKES_SQL = f"""
WITH top_states AS ({TOP_VEHICLE_STATES_SQL}), top_colors AS ({TOP_VEHICLE_COLORS_SQL})
SELECT VEH_MAKE_ID, COUNT(*) AS count
FROM charges JOIN persons USING (CRASH_ID) JOIN units USING (CRASH_ID)
WHERE CHARGE LIKE '%SPEED%' AND DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM top_states)
  AND VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM top_colors)
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""
