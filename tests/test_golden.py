"""Hand-worked answers on the six-crash extract: fan-out, NULLs, sentinels and ties."""

import pytest

from crashlens.plans import analyses as A

from golden import load


@pytest.fixture(scope="module")
def g(spark, tmp_path_factory):
    return load(spark, tmp_path_factory.mktemp("golden"))


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_male_fatalities_tests_each_row_alone(g):
    rows = A.male_fatalities(g["persons"]).collect()
    assert [r.CRASH_ID for r in rows] == [4]


def test_two_wheelers_match_substring(g):
    assert A.two_wheelers(g["units"]).count() == 2


def test_fatal_no_airbag_makes_count_pairs(g):
    assert pairs(A.fatal_no_airbag_makes(g["units"], g["persons"])) == [("DELTA", 2), ("ALFA", 1), ("BRAVO", 1)]


def test_licensed_hit_and_run_counts_each_pair(g):
    assert A.licensed_hit_and_run(g["units"], g["persons"]).count() == 4


def test_non_female_states_keep_null_state(g):
    assert pairs(A.non_female_states(g["persons"])) == [("OK", 3), ("TX", 2), ("NM", 1), (None, 1)]


def test_casualty_slice_loses_rows_with_null_counts(g):
    assert pairs(A.casualty_makes_ranked(g["units"])) == [("CHARLIE", 3), ("DELTA", 3), ("ECHO", 1)]


def test_top_ethnicity_breaks_ties_by_value(g):
    assert pairs(A.top_ethnicity_by_body_style(g["units"], g["persons"])) == [
        ("CAR", "E2"), ("MOTORCYCLE", "E1"), ("POLICE MOTORCYCLE", "E2")]


def test_alcohol_zip_codes_keep_leading_zero(g):
    assert pairs(A.alcohol_zip_codes(g["units"], g["persons"])) == [("75001", 2), ("02134", 1), ("73301", 1)]


def test_insured_damage_rows_and_crashes(g):
    assert A.insured_damage_rows(g["damages"], g["units"]).count() == 3
    assert sorted(r.CRASH_ID for r in A.insured_damage_crashes(g["damages"], g["units"]).collect()) == [1, 3]


def test_top_vehicle_states_drop_integers_only(g):
    assert pairs(A.top_vehicle_states(g["units"])) == [("TX", 3), ("NA", 1), ("OK", 1), (None, 1)]


def test_top_vehicle_colors_drop_na(g):
    assert pairs(A.top_vehicle_colors(g["units"])) == [("RED", 4), ("BLU", 2)]


def test_speeding_makes_multiply_triples(g):
    assert pairs(A.speeding_makes(g["charges"], g["persons"], g["units"])) == [("ALFA", 4), ("BRAVO", 4), ("NA", 1)]


def test_repeat_rows_splits_large_counts(spark):
    from crashlens.operators.pairs import repeat_rows

    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 25)], "k string, n long")
    got = repeat_rows(df, "n", chunk=4).groupBy("k").count()
    assert sorted(tuple(r) for r in got.collect()) == [("b", 1), ("c", 7), ("d", 25)]
