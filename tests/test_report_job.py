"""The report job: folders, answers, one-file ranked results, restart after a stop."""

import os

import pytest

from crashlens.operators.ranking import rank_order
from crashlens.plans import analyses as A
from crashlens.plans.report import ANALYSIS_NAMES, REPORT_ROW_COUNTS_SQL, run_report
from crashlens.sources.sinks import read_result, roundtrip, write_result
from crashlens.sources.tables import CrashDataset, MissingColumnsError, conform

from conftest import duck, rows_of


def _tables(spark, root):
    d = CrashDataset(spark, root)
    return {t: d.table(t) for t in ("units", "persons", "charges", "damages", "endorsements", "restrictions")}


def _part_files(path):
    return sorted(f for f in os.listdir(path) if f.startswith("part-"))


def test_report_writes_every_result_and_answers(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    result = run_report(spark, _tables(spark, sf001), out)
    expected = dict(duck(sf001).execute(REPORT_ROW_COUNTS_SQL).fetchall())
    assert dict(rows_of(result.summary)) == expected
    for name in ANALYSIS_NAMES:
        assert os.path.exists(f"{out}/{name}/_SUCCESS")
    assert len(_part_files(f"{out}/fatal_no_airbag_makes")) == 1
    top = [r[0] for r in duck(sf001).execute(A.FATAL_NO_AIRBAG_MAKES_SQL).fetchall()]
    assert result.answers["fatal_no_airbag_makes"] == top
    assert result.answers["male_fatalities"] == expected["male_fatalities"]
    ids = duck(sf001).execute(A.INSURED_DAMAGE_CRASHES_SQL).fetchall()
    assert result.answers["insured_damage_rows"]["count"] == len(ids)
    first = duck(sf001).execute(A.NON_FEMALE_STATES_SQL).fetchall()[0][0]
    assert result.answers["non_female_states"] == first


def test_report_resumes_after_a_stop(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    tables = _tables(spark, sf001)
    run_report(spark, tables, out, only=ANALYSIS_NAMES[:3], resume=True)
    # Simulate a write cut off mid-way: a stray part file in a later result's folder.
    os.makedirs(f"{out}/licensed_hit_and_run", exist_ok=True)
    with open(f"{out}/licensed_hit_and_run/part-99999-stale.csv", "w") as fh:
        fh.write("CRASH_ID,VEH_HNR_FL,DRVR_LIC_TYPE_ID\n1,Y,DRIVER LICENSE\n")
    resumed = run_report(spark, tables, out, resume=True)
    assert set(resumed.skipped) == set(ANALYSIS_NAMES[:3])
    assert dict(rows_of(resumed.summary)) == dict(duck(sf001).execute(REPORT_ROW_COUNTS_SQL).fetchall())
    assert "part-99999-stale.csv" not in os.listdir(f"{out}/licensed_hit_and_run")
    again = run_report(spark, tables, out, resume=True)
    assert again.skipped == ()  # the run before had finished


def test_an_ordinary_run_keeps_no_records(spark, sf0001, tmp_path):
    run_report(spark, _tables(spark, sf0001), str(tmp_path), only=ANALYSIS_NAMES[:1])
    assert os.listdir(tmp_path) == [ANALYSIS_NAMES[0]]


def test_analysis_keeps_line_breaks(spark, tmp_path):
    """A made-up person whose texts hold line breaks comes back as one row."""
    persons = spark.createDataFrame(
        [(1, "MALE", 3, 'a "b"\nc\r\nd\\')], "CRASH_ID long, PRSN_GNDR_ID string, DEATH_CNT int, PRSN_ETHNICITY_ID string"
    )
    run_report(spark, {"persons": persons}, str(tmp_path), only=["male_fatalities"])
    assert rows_of(read_result(spark, f"{tmp_path}/male_fatalities", "csv", persons.schema)) == rows_of(persons)


def test_changed_input_starts_a_new_run(spark, sf001, sf0001, tmp_path):
    out = str(tmp_path / "report")
    run_report(spark, _tables(spark, sf0001), out, only=ANALYSIS_NAMES[:2], resume=True)
    resumed = run_report(spark, _tables(spark, sf001), out, resume=True)
    assert resumed.skipped == ()
    assert dict(rows_of(resumed.summary)) == dict(duck(sf001).execute(REPORT_ROW_COUNTS_SQL).fetchall())


def test_whole_table_is_the_answer(spark, sf001, tmp_path):
    name = "top_ethnicity_by_body_style"
    result = run_report(spark, _tables(spark, sf001), str(tmp_path), only=[name])
    expected = duck(sf001).execute(A.TOP_ETHNICITY_BY_BODY_STYLE_SQL).fetchall()
    assert sorted(tuple(r.values()) for r in result.answers[name]) == sorted(expected)


def test_missing_required_column_fails_clearly(spark, sf001):
    units = spark.read.parquet(f"{sf001}/units.parquet").drop("VEH_MAKE_ID")
    with pytest.raises(MissingColumnsError, match="VEH_MAKE_ID"):
        conform(units, "units")


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet", "orc"])
def test_result_round_trips_exact_values(spark, tmp_path, fmt):
    # Made-up rows with outer spaces, leading zeros, NULLs, line breaks, quotes, backslashes and an empty text.
    texts = ["a\nb", "a\rb", "a\r\nb", "\n", 'say "no"', '"', "back\\slash", '\\"', "end\\", ",", "#1"]
    df = spark.createDataFrame(
        [(" 02134 ", 3), ("02134", None), (None, 1), ("", 2), *((text, 4) for text in texts)], "DRVR_ZIP string, count bigint"
    )
    path = str(tmp_path / fmt)
    assert write_result(df, path, fmt) == 15
    assert write_result(df, path, fmt) == 15
    back = read_result(spark, path, fmt, df.schema)
    assert sorted(rows_of(back), key=str) == sorted(rows_of(df), key=str)


def test_roundtrip_of_results(spark, sf0001, tmp_path):
    d = CrashDataset(spark, sf0001)
    res = {
        "fatal_no_airbag_makes": (A.fatal_no_airbag_makes(d.units, d.persons), rank_order("count", "VEH_MAKE_ID")),
        "insured_damage_rows": (A.insured_damage_rows(d.damages, d.units), None),
    }
    rows = roundtrip(res, str(tmp_path), ("csv", "parquet")).collect()
    assert len(rows) == 4
    assert all(r.same and r.rows_written == r.rows_read for r in rows)
