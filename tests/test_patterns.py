"""Consistency checks, count revisions and crash patterns against SQL and brute force."""

import random
from itertools import combinations

import pytest

from crashlens import jobs
from crashlens.plans import patterns, quality, versions

from conftest import assert_matches_sql

CASES = {
    jobs.cross_table_consistency: quality.TABLE_CONSISTENCY_SQL,
    jobs.crash_count_revisions: versions.CRASH_COUNT_REVISIONS_SQL,
    jobs.crash_black_spots: patterns.CRASH_BLACK_SPOTS_SQL,
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), CASES[job], root)


def test_black_spots_across_the_date_line(spark):
    """Made-up crashes: two on either side of the date line, two at one point near a pole, one alone."""
    places = [(0.0, 179.999), (0.0, -179.999), (89.999, 0.0), (89.999, 0.0), (89.999, 180.0), (10.0, 10.0)]
    crashes = spark.createDataFrame(
        [(i, 1, "ORIGINAL", *place) for i, place in enumerate(places)],
        "CRASH_ID long, REPORT_VERSION int, RPT_STATUS string, LATITUDE double, LONGITUDE double",
    )
    persons = spark.createDataFrame([(1, "KILLED"), (2, "KILLED")], "CRASH_ID long, PRSN_INJRY_SEV_ID string")
    got = {r.CRASH_ID: (r.nearby_crashes, r.nearby_fatal_crashes) for r in patterns.crash_black_spots(crashes, persons).collect()}
    assert got == {0: (1, 1), 1: (1, 0), 2: (2, 0), 3: (2, 1), 4: (2, 1), 5: (0, 0)}


def test_factor_combinations(spark):
    """Made-up item lists; 7 of 700 crashes are exactly one percent."""
    rows = [(["a", "b", "c"], True)] * 7 + [(["a", "b"], False)] * 93 + [(["d"], True)] * 6 + [([], False)] * 594
    got = {tuple(r["items"]): r for r in patterns.factor_combinations(spark.createDataFrame(rows, "items array<string>, fatal boolean")).collect()}
    held = {s: [f for items, f in rows if set(s) <= set(items)] for n in (1, 2, 3) for s in combinations("abcd", n)}
    assert {s: (r.crashes, r.fatal_crashes) for s, r in got.items()} == {s: (len(f), sum(f)) for s, f in held.items() if len(f) >= 7}
    assert got["a", "b"].lift == pytest.approx(0.07 / (13 / 700))


def test_subsets_of_frequent_combinations_are_frequent(spark, sf0001):
    found = {tuple(r["items"]): r.crashes for r in jobs.crash_factor_combinations(spark, sf0001).collect()}
    assert found
    for items, crashes in found.items():
        assert all(found[s] >= crashes for s in combinations(items, len(items) - 1) if s)


def test_rows_within_reach_meet_with_few_copies(spark):
    """Made-up points: no near pair is lost, also below zero, and rows meet in far fewer cells than the 27 around their own."""
    rng = random.Random(3)
    rows = [(i, *(rng.uniform(-40, 40) for _ in range(3))) for i in range(600)]
    points, reach = spark.createDataFrame(rows, "id int, x double, y double, z double"), dict.fromkeys("xyz", (5.0, 5.0))
    pairs = patterns.within_reach(points, points, reach)
    near = pairs.where("abs(x - _x) <= 5 AND abs(y - _y) <= 5 AND abs(z - _z) <= 5").select("id", "_id").collect()
    expected = {(a[0], b[0]) for a in rows for b in rows if all(abs(p - q) <= 5 for p, q in zip(a[1:], b[1:]))}
    assert len(near) == len(expected) and {tuple(r) for r in near} == expected
    everywhere = spark.range(1).selectExpr("explode(sequence(-9, 9)) AS x").selectExpr("20D * x + 10 AS x")
    every = everywhere.crossJoin(everywhere.withColumnRenamed("x", "y")).crossJoin(everywhere.withColumnRenamed("x", "z"))
    assert patterns.within_reach(points, every, reach).count() < 5 * len(rows)
