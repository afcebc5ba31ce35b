"""Vehicles that crash repeatedly or under mistyped VINs, and a person table fit for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeat_vehicle_outcomes(units: DataFrame) -> DataFrame:
    """Casualties in crashes of vehicles (by VIN) seen in several crashes, against those seen once.

    Casualties are those of all units of a crash. A crash with vehicles of both groups counts in both.
    """
    rows = units.dropDuplicates(["CRASH_ID", "UNIT_NBR"])
    casualties = rows.groupBy("CRASH_ID").agg(
        F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).alias("injuries"), F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).alias("deaths")
    )
    seen = rows.where("VIN IS NOT NULL").select("CRASH_ID", "VIN").distinct()
    groups = seen.groupBy("VIN").agg(F.when(F.count(F.lit(1)) > 1, "repeat").otherwise("once").alias("vehicle_group"))
    vehicles = groups.groupBy("vehicle_group").agg(F.count(F.lit(1)).alias("vehicles"))
    crashes = (
        seen.join(groups, "VIN").select("vehicle_group", "CRASH_ID").distinct().join(casualties, "CRASH_ID")
        .groupBy("vehicle_group")
        .agg(F.count(F.lit(1)).alias("crashes"), F.sum("injuries").alias("injuries"), F.sum("deaths").alias("deaths"))
    )
    return vehicles.join(crashes, "vehicle_group").withColumns(
        {f"{c}_per_crash": F.col(c) / F.col("crashes") for c in ("injuries", "deaths")}
    )


REPEAT_VEHICLE_OUTCOMES_SQL = """
WITH u AS (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR) * FROM units),
     g AS (SELECT VIN, CASE WHEN COUNT(DISTINCT CRASH_ID) > 1 THEN 'repeat' ELSE 'once' END AS vehicle_group
           FROM u WHERE VIN IS NOT NULL GROUP BY VIN),
     c AS (SELECT DISTINCT vehicle_group, CRASH_ID FROM u JOIN g USING (VIN))
SELECT vehicle_group, (SELECT COUNT(*) FROM g WHERE g.vehicle_group = c.vehicle_group) AS vehicles,
       COUNT(DISTINCT CRASH_ID) AS crashes, CAST(SUM(COALESCE(TOT_INJRY_CNT, 0)) AS BIGINT) AS injuries,
       CAST(SUM(COALESCE(DEATH_CNT, 0)) AS BIGINT) AS deaths,
       SUM(COALESCE(TOT_INJRY_CNT, 0)) / COUNT(DISTINCT CRASH_ID) AS injuries_per_crash,
       SUM(COALESCE(DEATH_CNT, 0)) / COUNT(DISTINCT CRASH_ID) AS deaths_per_crash
FROM c JOIN u USING (CRASH_ID) GROUP BY vehicle_group
"""

#: Columns that together could single out a person.
QUASI_IDENTIFIERS = ("age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "zip3")


def person_public_release(persons: DataFrame, k: int = 5) -> DataFrame:
    """One row per person without identifiers; combinations shared by fewer than ``k`` people are blanked.

    Keeps ten-year age bands, gender, ethnicity, the first three characters of the ZIP code, and always the injury severity.
    """
    age = F.col("PRSN_AGE")
    people = persons.distinct().select(
        F.when(age.between(1, 110), F.floor(age / 10) * 10).cast("int").alias("age_band"), "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID",
        F.substring("DRVR_ZIP", 1, 3).alias("zip3"), "PRSN_INJRY_SEV_ID",
    )
    shared = people.groupBy(*QUASI_IDENTIFIERS).agg(F.count(F.lit(1)).alias("people")).where(F.col("people") >= k)
    shared = shared.select(*(F.col(c).alias(f"_{c}") for c in QUASI_IDENTIFIERS), "people")
    same = [people[c].eqNullSafe(shared[f"_{c}"]) for c in QUASI_IDENTIFIERS]
    return people.join(shared, same, "left").select(
        *(F.when(F.col("people").isNotNull(), F.col(c)).alias(c) for c in QUASI_IDENTIFIERS), "PRSN_INJRY_SEV_ID"
    )


PERSON_PUBLIC_RELEASE_SQL = """
WITH p AS (SELECT CASE WHEN PRSN_AGE BETWEEN 1 AND 110 THEN PRSN_AGE // 10 * 10 END AS a, PRSN_GNDR_ID AS g,
                  PRSN_ETHNICITY_ID AS e, left(DRVR_ZIP, 3) AS z, PRSN_INJRY_SEV_ID FROM (SELECT DISTINCT * FROM persons)),
     n AS (SELECT *, COUNT(*) OVER (PARTITION BY a, g, e, z) >= 5 AS safe FROM p)
SELECT CASE WHEN safe THEN a END AS age_band, CASE WHEN safe THEN g END AS PRSN_GNDR_ID,
       CASE WHEN safe THEN e END AS PRSN_ETHNICITY_ID, CASE WHEN safe THEN z END AS zip3, PRSN_INJRY_SEV_ID FROM n
"""


def vin_typo_matches(units: DataFrame) -> DataFrame:
    """Pairs of VINs that differ in one character and share a make and model year: probably one vehicle, mistyped once.

    Returns the two VINs in binary order, the ``position`` where they differ and the ``crashes`` with either. Near VINs are
    equal in one half, so each VIN is shuffled twice, by either half. If others share that half, the VIN is put there under a
    hash of every form of it with one character of the other half left out, so near VINs meet in small groups: their members
    differ in a single character. Text is compared exactly; NULL makes and years never match.
    """
    vehicles = units.where("VIN IS NOT NULL AND VEH_MAKE_ID IS NOT NULL AND VEH_MOD_YEAR IS NOT NULL")
    middle = F.expr("char_length(VIN) div 2").cast("int")
    halves = (
        vehicles.where("VIN != ''").select("VIN", "VEH_MAKE_ID", "VEH_MOD_YEAR").distinct()
        .select("*", middle.alias("middle"), F.explode(F.array(F.lit(True), F.lit(False))).alias("late")).where("late OR middle > 0")
        .withColumn("half", F.expr("xxhash64(VEH_MAKE_ID, VEH_MOD_YEAR, late, if(late, left(VIN, middle), substring(VIN, middle + 1)))"))
        .withColumn("sharing", F.count(F.lit(1)).over(Window.partitionBy("half"))).where("sharing > 1")
    )
    position = F.expr("explode(if(late, sequence(middle + 1, char_length(VIN)), sequence(1, middle)))").alias("position")
    rest = {vin: (F.expr(f"substring({vin}, 1, position - 1)"), F.expr(f"substring({vin}, position + 1)")) for vin in ("VIN", "vin_a", "vin_b")}
    groups = (
        halves.select("half", "VIN", "VEH_MAKE_ID", "VEH_MOD_YEAR", position)
        .groupBy("half", "position", F.xxhash64("VEH_MAKE_ID", "VEH_MOD_YEAR", *rest["VIN"]).alias("form"))
        .agg(F.collect_set("VIN").alias("vins")).where(F.size("vins") > 1)
    )
    same = [a == b for a, b in zip(rest["vin_a"], rest["vin_b"], strict=True)]
    pairs = (
        groups.select("position", "vins", F.explode("vins").alias("vin_a"))
        .select("position", "vin_a", F.explode("vins").alias("vin_b")).where((F.col("vin_a") < F.col("vin_b")) & same[0] & same[1])
        .distinct()
    )
    crashes = units.select("VIN", "CRASH_ID")
    return (
        pairs.select("*", F.explode(F.array("vin_a", "vin_b")).alias("VIN")).join(crashes, "VIN")
        .groupBy("vin_a", "vin_b", "position").agg(F.count_distinct("CRASH_ID").alias("crashes"))
    )


VIN_TYPO_MATCHES_SQL = """
WITH v AS (SELECT DISTINCT VIN, VEH_MAKE_ID, VEH_MOD_YEAR FROM units WHERE VIN <> ''),
     m AS (SELECT *, unnest(range(1, length(VIN) + 1)) AS position FROM v),
     k AS (SELECT *, left(VIN, position - 1) AS a, substr(VIN, position + 1) AS b FROM m),
     p AS (SELECT DISTINCT x.VIN AS vin_a, y.VIN AS vin_b, CAST(x.position AS INT) AS position
           FROM k x JOIN k y USING (VEH_MAKE_ID, VEH_MOD_YEAR, position, a, b) WHERE x.VIN < y.VIN)
SELECT vin_a, vin_b, position, COUNT(DISTINCT CRASH_ID) AS crashes
FROM p JOIN units ON VIN IN (vin_a, vin_b) GROUP BY ALL
"""
