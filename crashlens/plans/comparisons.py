"""Comparisons that allow for chance and for unlike crashes: county risks, lasting changes, the effect of restraints."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions.predicates import utc_wall_clock
from crashlens.plans.breakdowns import distinct_persons, distinct_units
from crashlens.plans.versions import COUNTY_FATALITY_COUNTS_SQL, CURRENT_CRASHES_SQL, county_fatality_counts, current_crashes


def county_risk_ranking(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Counties ranked by people killed per crash, with rates moved towards the overall one as far as chance may explain them.

    This is the empirical Bayes estimate of Marshall: the spread of the counties' rates beyond what chance
    alone would give is taken as real, and a county keeps the more of its own rate the more crashes it has.
    """
    counties = county_fatality_counts(crashes, persons).where("RPT_CNTY_ID IS NOT NULL").select(
        "RPT_CNTY_ID", "crashes", "persons_killed", (F.col("persons_killed") / F.col("crashes")).alias("raw_rate")
    )
    n, d, r = F.col("crashes"), F.col("persons_killed"), F.col("raw_rate")
    overall = Window.partitionBy()  # one row per county
    m = F.sum(d).over(overall) / F.sum(n).over(overall)
    spread = F.sum(n * (r - F.col("m")) ** 2).over(overall) / F.sum(n).over(overall)
    real = F.greatest(spread - F.col("m") / F.avg(n).over(overall), F.lit(0.0))
    adjusted = F.when(F.col("a") == 0, F.col("m")).otherwise(F.col("m") + (r - F.col("m")) * F.col("a") / (F.col("a") + F.col("m") / n))
    return (
        counties.withColumn("m", m).withColumn("a", real).withColumn("adjusted_rate", adjusted)
        .withColumn("rank", F.rank().over(Window.orderBy(F.desc("adjusted_rate"))).cast("long")).drop("m", "a")
    )


COUNTY_RISK_RANKING_SQL = f"""
WITH c AS (SELECT RPT_CNTY_ID, crashes AS n, persons_killed AS d, persons_killed / crashes AS r
           FROM ({COUNTY_FATALITY_COUNTS_SQL}) WHERE RPT_CNTY_ID IS NOT NULL),
     m AS (SELECT SUM(d) / SUM(n) AS m, AVG(n) AS n_mean FROM c),
     s AS (SELECT greatest(SUM(n * (r - m) ** 2) / SUM(n) - ANY_VALUE(m / n_mean), 0) AS a FROM c, m),
     e AS (SELECT c.*, CASE WHEN a = 0 THEN m ELSE m + (r - m) * a / (a + m / n) END AS adjusted_rate FROM c, m, s)
SELECT RPT_CNTY_ID, n AS crashes, d AS persons_killed, r AS raw_rate, adjusted_rate, RANK() OVER (ORDER BY adjusted_rate DESC) AS rank
FROM e
"""


def restraint_effect(persons: DataFrame, units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Odds of being killed with each restraint against ``NONE``, among people in like vehicles at like speed limits.

    Odds ratios of all pairs of body style and speed limit are joined by the Mantel-Haenszel method; ``ci_low`` and ``ci_high``
    bound them with 95 % confidence (Robins, Breslow and Greenland). People of unknown severity, without a unit or
    without a current crash are left out. All is computed from one small row of counts per restraint and stratum.
    """
    severity = F.col("PRSN_INJRY_SEV_ID")
    people = distinct_persons(persons, "PRSN_REST_ID", "PRSN_INJRY_SEV_ID").where(
        F.col("PRSN_REST_ID").isNotNull() & severity.isNotNull() & ~severity.isin("UNKNOWN", S.NA)
    )
    strata = ["style", "speed"]
    cells = (
        people.join(distinct_units(units, "VEH_BODY_STYL_ID"), ["CRASH_ID", "UNIT_NBR"])
        .join(current_crashes(crashes).select("CRASH_ID", "CRASH_SPEED_LIMIT"), "CRASH_ID")
        .groupBy("PRSN_REST_ID", F.to_json(F.struct("VEH_BODY_STYL_ID")).alias("style"),
                 F.to_json(F.struct("CRASH_SPEED_LIMIT")).alias("speed"))  # so that NULL equals NULL
        .agg(F.count_if(severity == S.KILLED).alias("a"), F.count_if(severity != S.KILLED).alias("b"))
    )
    none = cells.where("PRSN_REST_ID = 'NONE'").select(*strata, F.col("a").alias("c"), F.col("b").alias("d"))
    a, b, c, d = (F.coalesce(x, F.lit(0)) for x in "abcd")
    n = a + b + c + d
    sums = {"R": a * d / n, "S": b * c / n}
    p, q = (a + d) / n, (b + c) / n
    sums |= {"PR": p * sums["R"], "PSQR": p * sums["S"] + q * sums["R"], "QS": q * sums["S"]}
    ratio = F.when(F.col("S") > 0, F.col("R") / F.col("S"))
    variance = F.when(
        (F.col("R") > 0) & (F.col("S") > 0),
        F.try_divide("PR", 2 * F.col("R") ** 2) + F.try_divide("PSQR", 2 * F.col("R") * F.col("S")) + F.try_divide("QS", 2 * F.col("S") ** 2),
    )
    return (
        cells.where("PRSN_REST_ID != 'NONE'").join(none, strata, "left").groupBy("PRSN_REST_ID")
        .agg(F.sum(F.col("a") + F.col("b")).alias("persons"), F.sum("a").alias("killed"), *(F.sum(x).alias(name) for name, x in sums.items()))
        .select("PRSN_REST_ID", "persons", "killed", ratio.alias("odds_ratio"),
                (ratio * F.exp(-1.96 * F.sqrt(variance))).alias("ci_low"), (ratio * F.exp(1.96 * F.sqrt(variance))).alias("ci_high"))
    )


RESTRAINT_EFFECT_SQL = f"""
WITH p AS (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR, PRSN_NBR) * FROM persons),
     u AS (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR) * FROM units),
     k AS (SELECT p.PRSN_REST_ID AS rest, u.VEH_BODY_STYL_ID AS s, c.CRASH_SPEED_LIMIT AS v, p.PRSN_INJRY_SEV_ID = 'KILLED' AS dead
           FROM p JOIN u USING (CRASH_ID, UNIT_NBR) JOIN ({CURRENT_CRASHES_SQL}) c USING (CRASH_ID)
           WHERE p.PRSN_INJRY_SEV_ID NOT IN ('UNKNOWN', 'NA')),
     r AS (SELECT DISTINCT rest FROM k WHERE rest <> 'NONE'),
     t AS (SELECT r.rest, s, v, COUNT(*) FILTER (k.rest = r.rest AND dead) AS a, COUNT(*) FILTER (k.rest = r.rest AND NOT dead) AS b,
                  COUNT(*) FILTER (k.rest = 'NONE' AND dead) AS c, COUNT(*) FILTER (k.rest = 'NONE' AND NOT dead) AS d
           FROM r JOIN k ON k.rest IN (r.rest, 'NONE') GROUP BY ALL),
     x AS (SELECT *, a * d / (a + b + c + d) AS mr, b * c / (a + b + c + d) AS ms, (a + d) / (a + b + c + d) AS mp FROM t),
     y AS (SELECT rest, CAST(SUM(a + b) AS BIGINT) AS persons, CAST(SUM(a) AS BIGINT) AS killed, SUM(mr) AS sr, SUM(ms) AS ss, SUM(mp * mr) AS pr,
                  SUM(mp * ms + (1 - mp) * mr) AS pq, SUM((1 - mp) * ms) AS qs FROM x GROUP BY rest),
     z AS (SELECT *, CASE WHEN ss > 0 THEN sr / ss END AS o,
                  CASE WHEN sr > 0 AND ss > 0 THEN 1.96 * sqrt(pr / (2 * sr ** 2) + pq / (2 * sr * ss) + qs / (2 * ss ** 2)) END AS w FROM y)
SELECT rest AS PRSN_REST_ID, persons, killed, o AS odds_ratio, o * exp(-w) AS ci_low, o * exp(w) AS ci_high FROM z
"""


def level_periods(counts: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """``(first, end)`` of the periods into which a series is cut at the least cost.

    The cost is the sum of squared differences from each period's mean, plus ``penalty`` for each cut. Costs within 1e-9 are
    equal; then fewer cuts win, then the earlier first cut that differs.
    """
    n = len(counts)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, counts.astype(float) ** 2))
    cost, cuts, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for first in reversed(range(n)):  # the best way to cut what begins here
        end = np.arange(first + 1, n + 1)
        total = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first) + np.where(end < n, penalty, 0) + cost[end]
        number = np.where(end < n, cuts[end] + 1, 0)
        equal = np.flatnonzero(total <= total.min() + 1e-9)
        best = equal[np.argmin(number[equal])]  # the first of them ends earliest
        cost[first], cuts[first], ends[first] = total[best], number[best], end[best]
    periods, first = [], 0
    while first < n:
        periods.append((first, int(ends[first])))
        first = int(ends[first])
    return periods


def county_trend_breaks(crashes: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Periods of months with a steady number of crashes per county; a new one begins where the level changed lastingly.

    A cut costs ``penalty`` times the county's monthly mean. Each county's crashes are first counted per month, so a task
    gets one short series. Months run from the first to the last with crashes anywhere; a county without change has one period.
    """
    clock = utc_wall_clock("CRASH_TS")
    monthly = current_crashes(crashes).where("RPT_CNTY_ID IS NOT NULL").groupBy(
        "RPT_CNTY_ID", (12 * F.year(clock) + F.month(clock) - 1).alias("month")
    ).agg(F.count(F.lit(1)).alias("crashes"))
    bounds = F.struct(F.min("month").alias("first"), F.max("month").alias("last"))
    series = monthly.withColumn("bounds", monthly.select(bounds).scalar()).select("RPT_CNTY_ID", "month", "crashes", "bounds.*")

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        first = int(rows["first"].iloc[0])
        counts = np.zeros(int(rows["last"].iloc[0]) - first + 1, np.int64)
        counts[rows["month"] - first] = rows["crashes"]

        def name(month: int) -> str:
            return f"{(first + month) // 12:04d}-{(first + month) % 12 + 1:02d}"

        return pd.DataFrame(
            [(rows["RPT_CNTY_ID"].iloc[0], name(a), name(b - 1), counts[a:b].sum(), counts[a:b].mean())
             for a, b in level_periods(counts, penalty * counts.mean())],
            columns=["RPT_CNTY_ID", "from_month", "to_month", "crashes", "monthly_mean"],
        )

    return series.groupBy("RPT_CNTY_ID").applyInPandas(
        periods, "RPT_CNTY_ID string, from_month string, to_month string, crashes bigint, monthly_mean double"
    )
