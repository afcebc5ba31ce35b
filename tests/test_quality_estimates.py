"""Data-quality jobs, estimates and crash groups: SQL, brute force and error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators.components import component_labels, vin_linked_crash_groups
from crashlens.plans import estimates as E
from crashlens.plans import quality as QA
from crashlens.plans.quality import classify_rows

from conftest import assert_matches_sql, duck, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_code_book_validation_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(jobs.code_book_validation(spark, root), QA.CODE_BOOK_VALIDATION_SQL, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_and_quarantine_counts_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(jobs.extract_dedup_write(spark, root), QA.DEDUP_COUNTS_SQL, root)
    assert_matches_sql(jobs.extract_row_quarantine(spark, root), QA.QUARANTINE_COUNTS_SQL, root)


def test_quarantine_outcomes_on_built_rows(spark):
    # Made-up unit rows: a NULL key, a tripled row, a bad total, a negative count, clean rows.
    cols = "CRASH_ID bigint, UNIT_NBR int, INCAP_INJRY_CNT int, NONINCAP_INJRY_CNT int, POSS_INJRY_CNT int, TOT_INJRY_CNT int, DEATH_CNT int"
    rows = [
        (None, 1, 0, 0, 0, 0, 0), (None, 1, 0, 0, 0, 0, 0),
        (1, 1, 1, 0, 0, 1, 0), (1, 1, 1, 0, 0, 1, 0), (1, 1, 1, 0, 0, 1, 0),
        (2, 1, 1, 1, 0, 5, 0), (2, 1, 1, 1, 0, 5, 0),
        (3, 1, 0, 0, 0, 0, -1),
        (4, 1, None, 0, 0, 7, 0),
        (5, 2, 0, 0, 0, 0, 0),
    ]
    df = spark.createDataFrame(rows, cols)
    got = Counter()
    for r in classify_rows(df, ("CRASH_ID", "UNIT_NBR")).collect():
        got[r.outcome] += r.copies
    assert got == {"null_key": 2, "repeat": 3, "bad_count": 2, "clean": 3}


@pytest.mark.parametrize("buckets", [1, QA.KEY_BUCKETS])
def test_rows_sharing_a_key_repeat_only_if_equal(spark, monkeypatch, buckets):
    monkeypatch.setattr(QA, "KEY_BUCKETS", buckets)
    cols = "CRASH_ID bigint, UNIT_NBR int, VIN string, INCAP_INJRY_CNT int, NONINCAP_INJRY_CNT int, POSS_INJRY_CNT int, TOT_INJRY_CNT int, DEATH_CNT int"
    counts = (0, 0, 0, 0, 0)
    rows = [
        (1, 1, "A", *counts), (1, 1, "B", *counts), (1, 1, None, *counts), (1, 1, None, *counts),
        (2, 1, "A", *counts), (2, None, "A", *counts), (None, None, None, *counts), (None, None, None, *counts),
    ]
    got = Counter()
    for r in classify_rows(spark.createDataFrame(rows, cols), ("CRASH_ID", "UNIT_NBR")).collect():
        got[r.CRASH_ID, r.VIN, r.outcome] += r.copies
    assert got == {
        (1, "A", "clean"): 1, (1, "B", "clean"): 1, (1, None, "clean"): 1, (1, None, "repeat"): 1,
        (2, "A", "clean"): 1, (2, "A", "null_key"): 1, (None, None, "null_key"): 2,
    }
    empty = spark.createDataFrame([], cols)
    assert classify_rows(empty, ("CRASH_ID", "UNIT_NBR")).isEmpty()


def test_only_rows_of_repeated_keys_are_shuffled_in_full(spark, sf0001):
    units = spark.read.parquet(f"{sf0001}/units.parquet")
    plan = classify_rows(units, QA.ROW_KEYS["units"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("LeftSemi") == 1
    assert sum("Exchange hashpartitioning" in line and "VIN#" in line for line in plan.splitlines()) == 1


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.VEH_MAKE_ID: r.crashes_est for r in jobs.approx_distinct_crashes_by_make(spark, sf001).collect()}
    exp = dict(duck(sf001).execute(E.APPROX_DISTINCT_CRASHES_BY_MAKE_SQL).fetchall())
    assert set(got) == set(exp)
    assert all(abs(got[k] - exp[k]) <= 0.05 * exp[k] for k in exp)


def test_age_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.VEH_MAKE_ID: r for r in jobs.approx_age_quantiles_by_make(spark, sf001).collect()}
    ages = duck(sf001).execute(
        "SELECT VEH_MAKE_ID, list(PRSN_AGE ORDER BY PRSN_AGE) FROM "
        "(SELECT DISTINCT ON (CRASH_ID, UNIT_NBR, PRSN_NBR) * FROM persons) p "
        "JOIN (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR) * FROM units) u USING (CRASH_ID, UNIT_NBR) "
        "WHERE PRSN_AGE IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _ in ages}
    for make, values in ages:
        n = len(values)
        row = got[make]
        assert row.persons == n
        for q, value in ((0.5, row.age_p50), (0.9, row.age_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_top_zips_are_the_exact_top(spark, sf001):
    from crashlens.plans.analyses import ALCOHOL_ZIP_CODES_SQL

    got = rows_of(jobs.approx_top_alcohol_zips(spark, sf001))
    assert got == duck(sf001).execute(ALCOHOL_ZIP_CODES_SQL).fetchall()


def test_sampled_estimate_scales_a_sample(spark, sf001):
    full = spark.read.parquet(f"{sf001}/units.parquet")
    est = E.sampled_casualties_by_make(full, fraction=1.0).orderBy("VEH_MAKE_ID")
    exact = rows_of(jobs.casualties_by_make(spark, sf001).select("VEH_MAKE_ID", "TOTAL_CASUALTIES_AGG").orderBy("VEH_MAKE_ID"))
    assert [(r.VEH_MAKE_ID, r.sampled_casualties) for r in est.collect()] == exact
    part = E.sampled_casualties_by_make(full, fraction=0.5, seed=3)
    total = part.agg(F.sum("sampled_rows")).first()[0]
    assert 0.4 * full.count() < total < 0.6 * full.count()


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for node, link in edges:
        find(node)
        if link in first:
            a, b = find(node), find(first[link])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[link] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return Counter((n, min(m), len(m)) for m in groups.values() for n in m)


def test_component_labels_follow_long_chains(spark):
    # A made-up chain of 40 crashes linked pairwise by VINs, plus a star and a loner.
    edges = [(i, f"V{i}") for i in range(40)] + [(i + 1, f"V{i}") for i in range(39)]
    edges += [(100 + i, "HUB") for i in range(5)] + [(500, "SOLO")]
    df = spark.createDataFrame(edges, "CRASH_ID bigint, VIN string")
    got = Counter(tuple(r) for r in vin_linked_crash_groups(df).collect())
    assert got == _union_find(edges)
    labels = {r.CRASH_ID: r.label for r in component_labels(df, "CRASH_ID", "VIN").collect()}
    assert labels[39] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vin_groups_match_union_find(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    edges = duck(root).execute("SELECT DISTINCT CRASH_ID, VIN FROM units WHERE VIN IS NOT NULL").fetchall()
    got = Counter(tuple(r) for r in jobs.vin_linked_crash_groups(spark, root).collect())
    assert got == _union_find(edges)


def test_age_quantiles_never_broadcast_a_table(spark, sf001):
    plan = jobs.approx_age_quantiles_by_make(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
