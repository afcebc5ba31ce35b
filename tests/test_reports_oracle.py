"""Breakdowns, crash-level questions and report-version queries against their SQL."""

import pytest

from crashlens import jobs
from crashlens.plans import breakdowns as B
from crashlens.plans import questions as Q
from crashlens.plans import versions as V

from conftest import assert_matches_sql

CASES = [
    (jobs.casualties_by_make, B.CASUALTIES_BY_MAKE_SQL, False),
    (jobs.top_makes_per_state, B.TOP_MAKES_PER_STATE_SQL, False),
    (jobs.makes_frequent_not_injurious, B.MAKES_FREQUENT_NOT_INJURIOUS_SQL, False),
    (jobs.state_code_parse, B.STATE_CODE_PARSE_SQL, False),
    (jobs.charge_text_counts, B.CHARGE_TEXT_COUNTS_SQL, False),
    (jobs.damaged_property_counts, B.DAMAGED_PROPERTY_COUNTS_SQL, False),
    (jobs.speeding_charge_share_by_state, B.SPEEDING_CHARGE_SHARE_BY_STATE_SQL, False),
    (jobs.licence_condition_counts, B.LICENCE_CONDITION_COUNTS_SQL, False),
    (jobs.alcohol_fatality_by_age_band, B.ALCOHOL_FATALITY_BY_AGE_BAND_SQL, False),
    (jobs.crash_summary, B.CRASH_SUMMARY_SQL, False),
    (jobs.unit_driver_pairs, B.UNIT_DRIVER_PAIRS_SQL, False),
    (jobs.distinct_crashes_per_table, B.DISTINCT_CRASHES_PER_TABLE_SQL, False),
    (jobs.pileup_crashes, B.PILEUP_CRASHES_SQL, False),
    (jobs.vin_repeat_history, B.VIN_REPEAT_HISTORY_SQL, False),
    (jobs.males_killed_crashes, Q.MALES_KILLED_CRASHES_SQL, False),
    (jobs.two_wheeler_crashes, Q.TWO_WHEELER_CRASHES_SQL, False),
    (jobs.hit_and_run_licensed_units, Q.HIT_AND_RUN_LICENSED_UNITS_SQL, False),
    (jobs.no_female_crash_states, Q.NO_FEMALE_CRASH_STATES_SQL, True),
    (jobs.alcohol_crash_zips, Q.ALCOHOL_CRASH_ZIPS_SQL, True),
    (jobs.no_property_high_damage_crashes, Q.NO_PROPERTY_HIGH_DAMAGE_CRASHES_SQL, False),
    (jobs.offence_states_top25, Q.OFFENCE_STATES_TOP25_SQL, True),
    (jobs.crash_version_upsert, V.CURRENT_CRASHES_SQL, False),
    (jobs.monthly_crash_trend, V.MONTHLY_CRASH_TREND_SQL, False),
    (jobs.county_fatality_counts, V.COUNTY_FATALITY_COUNTS_SQL, False),
    (jobs.late_report_share, V.LATE_REPORT_SHARE_SQL, False),
    (jobs.hit_and_run_by_county, V.HIT_AND_RUN_BY_COUNTY_SQL, False),
    (jobs.unit_facts_by_month_write, V.UNIT_FACTS_BY_MONTH_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, job, sql, ordered, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, root), sql, root, ordered=ordered)
