"""Reports that compare crashes with each other, over time and between groups: against SQL, brute force and by hand."""

import datetime
import re
from itertools import combinations

import numpy as np
import pytest

from crashlens import jobs
from crashlens.plans import comparisons, estimates, monthly_counts, patterns, vehicles_and_people

from conftest import assert_matches_sql, duck, rows_of

CASES = {
    jobs.secondary_crashes: patterns.SECONDARY_CRASHES_SQL,
    jobs.county_risk_ranking: comparisons.COUNTY_RISK_RANKING_SQL,
    jobs.restraint_effect: comparisons.RESTRAINT_EFFECT_SQL,
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), CASES[job], root)


def test_secondary_crashes_near_in_space_and_time(spark):
    """Made-up crashes: minutes after noon, and places in thousandths of a degree (111 m) along a meridian or across the date line."""
    places = {1: (0, 10.0, 0.0), 2: (30, 10.017, 0.0), 3: (30, 10.0, 0.0), 4: (120, 10.0, 0.0), 5: (121, 10.0, 0.0), 6: (40, 10.036, 0.0),
              7: (500, 0.0, 179.995), 8: (510, 0.0, -179.995), 9: (515, None, 0.0)}
    noon = datetime.datetime(2022, 5, 1, 12)
    crashes = spark.createDataFrame(
        [(i, 1, "ORIGINAL", noon + datetime.timedelta(minutes=at), lat, lon) for i, (at, lat, lon) in places.items()],
        "CRASH_ID long, REPORT_VERSION int, RPT_STATUS string, CRASH_TS timestamp, LATITUDE double, LONGITUDE double",
    )
    got = {r[0]: tuple(r[1:]) for r in patterns.secondary_crashes(crashes).collect()}
    # 6 is 2.1 km from crash 2 and so alone; 5 is too late for crash 1.
    assert got == {2: (1, 1, 30.0), 3: (1, 1, 30.0), 4: (3, 2, 90.0), 5: (3, 4, 1.0), 8: (1, 7, 10.0)}
    wider = {r[0]: r[1] for r in patterns.secondary_crashes(crashes, hours=3, radius=5000).collect()}
    assert all(wider[i] >= n for i, (n, *_) in got.items())


def test_vins_with_one_other_character(spark):
    """Made-up vehicles; other cases, lengths, makes and NULL years never match."""
    rows = [(1, "AAA", "M", 1), (1, "AAA", "M", 1), (2, "AAB", "M", 1), (3, "ABB", "M", 1), (4, "AAC", "N", 1), (5, "AA", "M", 1),
            (6, "aab", "M", 1), (7, "AAD", "M", None), (8, "", "M", 1), (9, None, "M", 1), (2, "AAA", "N", 2), (3, "\U0001f697AB", "M", 1)]
    units = spark.createDataFrame(rows, "CRASH_ID long, VIN string, VEH_MAKE_ID string, VEH_MOD_YEAR int")
    got = set(rows_of(vehicles_and_people.vin_typo_matches(units)))
    assert got == {("AAA", "AAB", 3, 2), ("AAB", "ABB", 2, 2), ("AAB", "\U0001f697AB", 1, 2)}


def test_counts_follow_versions_in_any_order(spark, tmp_path):
    """Made-up reports, one at a time and in another order than their versions."""
    month = {m: datetime.datetime(2022, m, 3) for m in (1, 2)}
    reports = [(1, 1, "ORIGINAL", month[1], "A"), (1, 3, "AMENDED", month[2], None), (1, 2, "AMENDED", month[1], "B"),
               (2, 2, "VOIDED", month[1], "A"), (2, 1, "ORIGINAL", month[1], "A"), (3, 1, "ORIGINAL", month[2], None)]
    schema = "CRASH_ID long, REPORT_VERSION int, RPT_STATUS string, CRASH_TS timestamp, RPT_CNTY_ID string"
    table = str(tmp_path / "counts")
    assert monthly_counts.read_monthly_counts(spark, table).isEmpty()
    effects = [monthly_counts.update_monthly_counts(spark, table, spark.createDataFrame([row], schema)) for row in [*reports, reports[1]]]
    assert effects == [True, True, False, True, False, True, False]
    assert rows_of(monthly_counts.read_monthly_counts(spark, table)) == [(None, "2022-02", 2)]


def test_periods_cost_least():
    """All ways to cut short random series."""
    random = np.random.default_rng(5)
    for _ in range(60):
        counts = random.integers(0, 6, random.integers(1, 9))
        penalty = float(random.choice([0, 1, 3, 10]))
        costs = []
        for k in range(len(counts)):
            for cuts in combinations(range(1, len(counts)), k):
                parts = np.split(counts, cuts)
                costs.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * k, k, cuts))
        least = min(costs)[0]
        _, _, cuts = min((c for c in costs if c[0] <= least + 1e-9), key=lambda c: c[1:])
        assert comparisons.level_periods(counts, penalty) == list(zip((0, *cuts), (*cuts, len(counts))))


def test_trend_periods_cover_every_month(spark, sf001):
    periods = jobs.county_trend_breaks(spark, sf001).toPandas().sort_values(["RPT_CNTY_ID", "from_month"])
    assert (periods.groupby("RPT_CNTY_ID").from_month.min() == periods.from_month.min()).all()
    assert (periods.groupby("RPT_CNTY_ID").to_month.max() == periods.to_month.max()).all()
    counted = duck(sf001).execute(f"SELECT SUM(crashes) FROM ({monthly_counts.MONTHLY_COUNTS_SQL}) WHERE RPT_CNTY_ID IS NOT NULL").fetchone()[0]
    assert periods.crashes.sum() == counted


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_vehicles_of_all_periods(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = duck(root).execute(f"""
        WITH v AS (SELECT DISTINCT VIN, strftime(CRASH_TS AT TIME ZONE 'UTC', '%Y-%m') AS m
                   FROM units JOIN ({patterns.CURRENT_CRASHES_SQL}) USING (CRASH_ID) WHERE VIN IS NOT NULL)
        SELECT a.m, b.m, COUNT(DISTINCT VIN) FROM (SELECT DISTINCT m FROM v) a JOIN (SELECT DISTINCT m FROM v) b ON a.m <= b.m
        JOIN v ON v.m BETWEEN a.m AND b.m GROUP BY ALL""").fetchall()
    got = {(f"{a:%Y-%m}", f"{b:%Y-%m}"): n for a, b, n in jobs.distinct_vehicles_by_period(spark, root).collect()}
    assert got.keys() == {(a, b) for a, b, _ in exact}
    assert all(abs(got[a, b] - n) <= 0.05 * n for a, b, n in exact)


def test_vehicles_of_chosen_days(spark, tmp_path):
    """Made-up crashes of one vehicle on two days and another, without letters in its VIN, on the second."""
    day = [datetime.date(2022, 1, d) for d in range(1, 6)]
    noon = [datetime.datetime(2022, 1, d, 12) for d in (2, 4)]
    crashes = spark.createDataFrame([(i, 1, "ORIGINAL", at) for i, at in enumerate(noon)], "CRASH_ID long, REPORT_VERSION int, RPT_STATUS string, CRASH_TS timestamp")
    units = spark.createDataFrame([(0, "V"), (1, "V"), (1, ""), (1, None), (7, "X")], "CRASH_ID long, VIN string")
    path = str(tmp_path / "days")
    estimates.write_daily_vehicles(units, crashes, path)
    ranges = [(day[0], day[0]), (day[0], day[1]), (day[1], day[3]), (day[3], day[4])]
    got = {(a, b): n for a, b, n in estimates.distinct_vehicles(spark, path, ranges).collect()}
    assert got == dict(zip(ranges, (0, 1, 2, 2)))


def test_vins_differing_at_any_position(spark):
    """Made-up vehicles of odd, even and very short length; positions are told apart only after VINs are dealt out."""
    vins = ["ABCDEFG", "ABCDEFGH", "Q", ""]
    vins += [v[:i] + "z" + v[i + 1:] for v in vins for i in range(len(v))]
    units = spark.createDataFrame([(i, v, "M", 2000) for i, v in enumerate(vins)], "CRASH_ID long, VIN string, VEH_MAKE_ID string, VEH_MOD_YEAR int")
    found = vehicles_and_people.vin_typo_matches(units)
    expected = {(a, b, at[0] + 1, 2) for a in vins for b in vins if a < b and len(a) == len(b)
                and len(at := [i for i, (x, y) in enumerate(zip(a, b)) if x != y]) == 1}
    assert len(expected) == 16 and set(rows_of(found)) == expected
    assert not re.search(r"hashpartitioning\([^)]*form#", found._jdf.queryExecution().executedPlan().toString())
