"""Crash-condition and occupant-outcome reports against their SQL statements."""

import pytest

from crashlens import jobs
from crashlens.plans import conditions as C
from crashlens.plans import versions as V

from conftest import assert_matches_sql

CASES = [
    (jobs.crash_conditions_fatality_rate, C.CRASH_CONDITIONS_FATALITY_RATE_SQL),
    (jobs.restraint_outcomes, C.RESTRAINT_OUTCOMES_SQL),
    (jobs.speed_limit_severity, C.SPEED_LIMIT_SEVERITY_SQL),
    (jobs.county_hit_and_run_trend, C.COUNTY_HIT_AND_RUN_TREND_SQL),
    (jobs.pedestrian_crash_hotspots, C.PEDESTRIAN_CRASH_HOTSPOTS_SQL),
    (jobs.make_model_year_casualties, C.MAKE_MODEL_YEAR_CASUALTIES_SQL),
    (jobs.report_amendment_changes, V.REPORT_AMENDMENT_CHANGES_SQL),
    (jobs.driver_age_speeding_share, C.DRIVER_AGE_SPEEDING_SHARE_SQL),
    (jobs.night_crash_share_by_county, C.NIGHT_CRASH_SHARE_BY_COUNTY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_condition_report_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, root), sql, root)
