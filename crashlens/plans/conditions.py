"""Crash conditions and outcomes: which circumstances, places, vehicles and drivers go with the
worst results.

Weather, light, speed limit, county, city and crash month come from the
current version of each crash report; restraint use, age and charges from the
person; make and model year from the unit. Persons count once (crash, unit and
person number). Every report is a small number of aggregations joined on
``CRASH_ID``, each side reduced per crash before they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions.predicates import utc_month
from crashlens.plans.breakdowns import PERSON_KEY, distinct_persons
from crashlens.plans.versions import CURRENT_CRASHES_SQL, current_crashes


def _known_persons(persons: DataFrame, *cols: str) -> DataFrame:
    sev = F.col("PRSN_INJRY_SEV_ID")
    return distinct_persons(persons, "PRSN_INJRY_SEV_ID", *cols).where(
        sev.isNotNull() & ~sev.isin(list(S.UNKNOWN_SEVERITIES))
    )


def crash_conditions_fatality_rate(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Current crashes, fatal crashes and the fatal share per weather and light condition."""
    current = current_crashes(crashes).select("CRASH_ID", "WTHR_COND_ID", "LIGHT_COND_ID")
    fatal = (
        persons.where(F.col("PRSN_INJRY_SEV_ID") == S.KILLED).select("CRASH_ID").distinct()
        .withColumn("_fatal", F.lit(1))
    )
    return (
        current.join(fatal, "CRASH_ID", "left")
        .groupBy("WTHR_COND_ID", "LIGHT_COND_ID")
        .agg(F.count(F.lit(1)).alias("crashes"), F.count("_fatal").alias("fatal_crashes"))
        .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes"))
    )


CRASH_CONDITIONS_FATALITY_RATE_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}),
     f AS (SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')
SELECT WTHR_COND_ID, LIGHT_COND_ID, COUNT(*) AS crashes, COUNT(f.CRASH_ID) AS fatal_crashes,
       COUNT(f.CRASH_ID) / COUNT(*) AS fatal_share
FROM cur LEFT JOIN f USING (CRASH_ID) GROUP BY 1, 2
"""


def _outcomes(df: DataFrame, *group: str) -> DataFrame:
    sev = F.col("PRSN_INJRY_SEV_ID")
    return (
        df.groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count(F.when(sev == S.KILLED, 1)).alias("killed"),
            F.count(F.when(sev.isin(list(S.INJURED_OR_KILLED)), 1)).alias("hurt"),
        )
        .withColumn("fatality_rate", F.col("killed") / F.col("persons"))
        .withColumn("hurt_rate", F.col("hurt") / F.col("persons"))
    )


_OUTCOME_SQL = """COUNT(*) AS persons,
       COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
       COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID IN ('POSSIBLE INJURY', 'NON-INCAPACITATING INJURY',
                                                    'INCAPACITATING INJURY', 'KILLED')) AS hurt,
       COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / COUNT(*) AS fatality_rate,
       COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID IN ('POSSIBLE INJURY', 'NON-INCAPACITATING INJURY',
                                                    'INCAPACITATING INJURY', 'KILLED')) / COUNT(*) AS hurt_rate"""

_KNOWN_PERSONS_SQL = """(SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID, {cols} FROM persons
  WHERE PRSN_INJRY_SEV_ID IS NOT NULL AND PRSN_INJRY_SEV_ID NOT IN ('UNKNOWN', 'NA'))"""


def restraint_outcomes(persons: DataFrame) -> DataFrame:
    """Persons, killed and hurt (injured or killed) with their rates per restraint, airbag and ejection."""
    cols = ("PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_EJCT_ID")
    return _outcomes(_known_persons(persons, *cols), *cols)


RESTRAINT_OUTCOMES_SQL = f"""
SELECT PRSN_REST_ID, PRSN_AIRBAG_ID, PRSN_EJCT_ID, {_OUTCOME_SQL}
FROM {_KNOWN_PERSONS_SQL.format(cols="PRSN_REST_ID, PRSN_AIRBAG_ID, PRSN_EJCT_ID")} GROUP BY 1, 2, 3
"""


def speed_limit_severity(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons, killed and hurt per ten-mile speed-limit band of the current crash report.

    ``speed_band`` is the limit rounded down to a multiple of ten; limits of
    zero or below (0 and -1 mark an unknown limit) and NULL give NULL.
    """
    limit = F.col("CRASH_SPEED_LIMIT")
    current = current_crashes(crashes).select(
        "CRASH_ID", F.when(limit > 0, F.floor(limit / 10).cast("int") * 10).alias("speed_band")
    )
    return _outcomes(_known_persons(persons).join(current, "CRASH_ID"), "speed_band")


SPEED_LIMIT_SEVERITY_SQL = f"""
WITH cur AS (SELECT CRASH_ID, CASE WHEN CRASH_SPEED_LIMIT > 0 THEN CAST(floor(CRASH_SPEED_LIMIT / 10) AS INTEGER) * 10 END AS speed_band
             FROM ({CURRENT_CRASHES_SQL}))
SELECT speed_band, {_OUTCOME_SQL}
FROM {_KNOWN_PERSONS_SQL.format(cols="1 AS one")} p JOIN cur USING (CRASH_ID) GROUP BY 1
"""


def county_hit_and_run_trend(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Hit-and-run vehicles and crashes per reporting county and UTC crash month of current reports."""
    current = current_crashes(crashes).select("CRASH_ID", "RPT_CNTY_ID", utc_month("CRASH_TS").alias("crash_month"))
    per_crash = (
        units.where(F.col("VEH_HNR_FL") == S.HIT_AND_RUN_FLAG)
        .select("CRASH_ID", "UNIT_NBR").distinct()
        .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_units"))
    )
    return (
        per_crash.join(current, "CRASH_ID")
        .groupBy("RPT_CNTY_ID", "crash_month")
        .agg(F.sum("_units").alias("hit_and_run_units"), F.count(F.lit(1)).alias("crashes"))
    )


COUNTY_HIT_AND_RUN_TREND_SQL = f"""
WITH cur AS (SELECT CRASH_ID, RPT_CNTY_ID, strftime(CRASH_TS AT TIME ZONE 'UTC', '%Y-%m') AS crash_month
             FROM ({CURRENT_CRASHES_SQL})),
     h AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE VEH_HNR_FL = 'Y')
SELECT RPT_CNTY_ID, crash_month, COUNT(*) AS hit_and_run_units, COUNT(DISTINCT CRASH_ID) AS crashes
FROM h JOIN cur USING (CRASH_ID) GROUP BY 1, 2
"""

#: Unit kinds that are people outside a vehicle.
VULNERABLE_UNITS = ("PEDESTRIAN", "PEDALCYCLIST")


def pedestrian_crash_hotspots(crashes: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """Current crashes with a pedestrian or cyclist unit per city and light condition, ranked.

    ``crashes`` counts such crashes, ``killed`` the distinct persons killed
    in them (any unit), and ``rank`` orders the places by crashes, then by
    people killed, then by city and light condition (NULL last).
    """
    vulnerable = units.where(F.col("UNIT_DESC_ID").isin(list(VULNERABLE_UNITS))).select("CRASH_ID").distinct()
    killed = (
        persons.where(F.col("PRSN_INJRY_SEV_ID") == S.KILLED).select(*PERSON_KEY).distinct()
        .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_killed"))
    )
    current = current_crashes(crashes).select("CRASH_ID", "RPT_CITY_ID", "LIGHT_COND_ID")
    counted = (
        current.join(vulnerable, "CRASH_ID", "left_semi")
        .join(killed, "CRASH_ID", "left")
        .groupBy("RPT_CITY_ID", "LIGHT_COND_ID")
        .agg(F.count(F.lit(1)).alias("crashes"), F.coalesce(F.sum("_killed"), F.lit(0).cast("long")).alias("killed"))
    )
    order = Window.orderBy(
        F.col("crashes").desc(), F.col("killed").desc(),
        F.col("RPT_CITY_ID").asc_nulls_last(), F.col("LIGHT_COND_ID").asc_nulls_last(),
    )
    return counted.withColumn("rank", F.row_number().over(order).cast("int"))


PEDESTRIAN_CRASH_HOTSPOTS_SQL = f"""
WITH cur AS ({CURRENT_CRASHES_SQL}),
     v AS (SELECT DISTINCT CRASH_ID FROM units WHERE UNIT_DESC_ID IN ('PEDESTRIAN', 'PEDALCYCLIST')),
     k AS (SELECT CRASH_ID, COUNT(*) AS n FROM (
             SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')
           GROUP BY CRASH_ID),
     c AS (SELECT RPT_CITY_ID, LIGHT_COND_ID, COUNT(*) AS crashes, CAST(coalesce(SUM(k.n), 0) AS BIGINT) AS killed
           FROM cur JOIN v USING (CRASH_ID) LEFT JOIN k USING (CRASH_ID) GROUP BY 1, 2)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY crashes DESC, killed DESC, RPT_CITY_ID ASC NULLS LAST,
                                   LIGHT_COND_ID ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""


def make_model_year_casualties(units: DataFrame, unknown_years: tuple[int, ...] = (0, 9999)) -> DataFrame:
    """Unit rows and casualties (injuries plus deaths) per known make and model year.

    Model years that stand for an unknown one and
    NULL are reported together as a NULL year; a row with either count NULL
    adds no casualties.
    """
    year = F.col("VEH_MOD_YEAR")
    casualties = F.col("TOT_INJRY_CNT").cast("long") + F.col("DEATH_CNT").cast("long")
    return (
        units.where(F.col("VEH_MAKE_ID").isNotNull() & (F.col("VEH_MAKE_ID") != S.NA))
        .select("VEH_MAKE_ID", F.when(~year.isin(*unknown_years), year).alias("model_year"),
                casualties.alias("_casualties"))
        .groupBy("VEH_MAKE_ID", "model_year")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("_casualties").alias("casualties"))
    )


MAKE_MODEL_YEAR_CASUALTIES_SQL = """
SELECT VEH_MAKE_ID, CASE WHEN VEH_MOD_YEAR NOT IN (0, 9999) THEN VEH_MOD_YEAR END AS model_year,
       COUNT(*) AS units, CAST(SUM(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS casualties
FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY 1, 2
"""


def driver_age_speeding_share(charges: DataFrame, persons: DataFrame, max_age: int = 110) -> DataFrame:
    """Share of speeding-related charges per ten-year age band of the charged person.

    A charge belongs to the person with the same crash, unit and person
    number; exact repeated charges count once and charges with NULL text or
    without their person are dropped. ``age_band`` is NULL for an unknown
    age (NULL, 0 or above ``max_age``). A charge is speeding when its
    upper-cased text contains ``SPEED``.
    """
    charged = charges.where(F.col("CHARGE").isNotNull()).distinct().select(*PERSON_KEY, "CHARGE")
    people = distinct_persons(persons, "PRSN_AGE")
    age = F.col("PRSN_AGE")
    band = F.when(age.isNotNull() & (age != 0) & (age <= max_age), F.floor(age / 10).cast("int") * 10)
    return (
        charged.join(people, list(PERSON_KEY))
        .select(band.alias("age_band"), F.upper("CHARGE").contains("SPEED").alias("_speeding"))
        .groupBy("age_band")
        .agg(F.count(F.lit(1)).alias("charges"), F.count(F.when(F.col("_speeding"), 1)).alias("speeding"))
        .withColumn("share", F.col("speeding") / F.col("charges"))
    )


DRIVER_AGE_SPEEDING_SHARE_SQL = """
WITH c AS (SELECT DISTINCT * FROM charges WHERE CHARGE IS NOT NULL),
     p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_AGE FROM persons)
SELECT CASE WHEN PRSN_AGE IS NOT NULL AND PRSN_AGE <> 0 AND PRSN_AGE <= 110
            THEN CAST(floor(PRSN_AGE / 10) AS INTEGER) * 10 END AS age_band,
       COUNT(*) AS charges, COUNT(*) FILTER (WHERE upper(CHARGE) LIKE '%SPEED%') AS speeding,
       COUNT(*) FILTER (WHERE upper(CHARGE) LIKE '%SPEED%') / COUNT(*) AS share
FROM c JOIN p USING (CRASH_ID, UNIT_NBR, PRSN_NBR) GROUP BY 1
"""


#: Light conditions that count as dark.
DARK_LIGHT_CONDITIONS = ("DARK, LIGHTED", "DARK, NOT LIGHTED")


def night_crash_share_by_county(crashes: DataFrame) -> DataFrame:
    """Share of current crashes in the dark per reporting county and UTC crash month.

    ``crashes`` counts current crashes with a known light condition (not
    NULL or ``UNKNOWN``); ``dark`` those whose condition is dark, lighted or
    not; ``dark_share`` is their ratio.
    """
    light = F.col("LIGHT_COND_ID")
    current = current_crashes(crashes).where(light.isNotNull() & (light != "UNKNOWN"))
    return (
        current.select("RPT_CNTY_ID", utc_month("CRASH_TS").alias("crash_month"),
                       light.isin(list(DARK_LIGHT_CONDITIONS)).alias("_dark"))
        .groupBy("RPT_CNTY_ID", "crash_month")
        .agg(F.count(F.lit(1)).alias("crashes"), F.count(F.when(F.col("_dark"), 1)).alias("dark"))
        .withColumn("dark_share", F.col("dark") / F.col("crashes"))
    )


NIGHT_CRASH_SHARE_BY_COUNTY_SQL = f"""
SELECT RPT_CNTY_ID, strftime(CRASH_TS AT TIME ZONE 'UTC', '%Y-%m') AS crash_month, COUNT(*) AS crashes,
       COUNT(*) FILTER (WHERE LIGHT_COND_ID IN ('DARK, LIGHTED', 'DARK, NOT LIGHTED')) AS dark,
       COUNT(*) FILTER (WHERE LIGHT_COND_ID IN ('DARK, LIGHTED', 'DARK, NOT LIGHTED')) / COUNT(*) AS dark_share
FROM ({CURRENT_CRASHES_SQL}) WHERE LIGHT_COND_ID IS NOT NULL AND LIGHT_COND_ID <> 'UNKNOWN' GROUP BY 1, 2
"""
