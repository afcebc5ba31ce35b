"""Properties: counting pairs from per-crash counts equals joining the rows, whatever the
partitioning, and the plans of the analyses stay inside the JVM without Cartesian products."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.operators.pairs import combination_count
from crashlens.operators.ranking import top_k
from crashlens.plans import analyses as A
from crashlens.plans import breakdowns as B
from crashlens.plans import questions as Q
from crashlens.plans import versions as V
from crashlens.sources.tables import CrashDataset

# Small made-up tables: crash IDs drawn from a few values so that one crash can be hot.
crash_ids = st.one_of(st.just(1), st.integers(min_value=1, max_value=6))
labels = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "NA"]))
left_rows = st.lists(st.tuples(crash_ids, labels), max_size=40)
right_rows = st.lists(st.tuples(crash_ids, labels), max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=left_rows, right=right_rows, parts=st.integers(min_value=1, max_value=5))
def test_combination_count_equals_plain_join(spark, left, right, parts):
    a = spark.createDataFrame(left, "CRASH_ID long, x string").repartition(parts)
    b = spark.createDataFrame(right, "CRASH_ID long, y string").repartition(parts)
    counted = combination_count([(a, ("x",)), (b, ("y",))], by=["x", "y"])
    joined = a.join(b, "CRASH_ID").groupBy("x", "y").agg(F.count(F.lit(1)).alias("count"))
    assert Counter(tuple(r) for r in counted.collect()) == Counter(tuple(r) for r in joined.collect())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(labels, st.integers(0, 3)), max_size=30), parts=st.integers(1, 4))
def test_top_k_is_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, n long")
    one = [tuple(r) for r in top_k(df.coalesce(1), "n", "k", 3).collect()]
    many = [tuple(r) for r in top_k(df.repartition(parts), "n", "k", 3).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))[:3]
    assert one == many == [tuple(r) for r in expected]


PLANNED = {
    "fatal_no_airbag_makes": lambda d: A.fatal_no_airbag_makes(d.units, d.persons),
    "licensed_hit_and_run": lambda d: A.licensed_hit_and_run(d.units, d.persons),
    "top_ethnicity_by_body_style": lambda d: A.top_ethnicity_by_body_style(d.units, d.persons),
    "alcohol_zip_codes": lambda d: A.alcohol_zip_codes(d.units, d.persons),
    "insured_damage_rows": lambda d: A.insured_damage_rows(d.damages, d.units),
    "speeding_makes": lambda d: A.speeding_makes(d.charges, d.persons, d.units),
    "crash_summary": lambda d: B.crash_summary(d.units, d.persons, d.charges, d.damages),
    "no_female_crash_states": lambda d: Q.no_female_crash_states(d.persons),
    "monthly_crash_trend": lambda d: V.monthly_crash_trend(d.crashes, d.persons),
    "vin_repeat_history": lambda d: B.vin_repeat_history(d.units),
}


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plan_has_no_cartesian_product_or_python(spark, sf0001, name):
    data = CrashDataset(spark, sf0001)
    for table in ("units", "persons", "charges", "damages", "crashes"):
        data.table(table)
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    df = PLANNED[name](data)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    assert set(tracker.getJobIdsForGroup()) == before
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final and "*(" in final


def test_filters_reach_the_scan(spark, sf0001):
    data = CrashDataset(spark, sf0001)
    plan = A.fatal_no_airbag_makes(data.units, data.persons)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(PRSN_INJRY_SEV_ID), IsNotNull(PRSN_AIRBAG_ID), EqualTo(PRSN_INJRY_SEV_ID,KILLED)" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,VEH_MAKE_ID:string>" in plan
