"""Histories, crash hours, repeat vehicles and the public person table against SQL, and the histories by hand."""

import datetime

import pytest

from crashlens import jobs
from crashlens.plans import vehicles_and_people as P
from crashlens.plans import versions as V

from conftest import assert_matches_sql

CASES = {
    jobs.crash_state_history: V.CRASH_STATE_HISTORY_SQL,
    jobs.fatal_crash_hours: V.FATAL_CRASH_HOURS_SQL,
    jobs.repeat_vehicle_outcomes: P.REPEAT_VEHICLE_OUTCOMES_SQL,
    jobs.person_public_release: P.PERSON_PUBLIC_RELEASE_SQL,
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), CASES[job], root)


def test_versions_in_force(spark):
    """Made-up reports: version 2 comes late, version 4 voids the crash, version 5 revives it."""
    rows = [(1, v, s, datetime.datetime(2022, 1, day)) for v, s, day in
            [(1, "ORIGINAL", 1), (3, "AMENDED", 5), (2, "AMENDED", 6), (4, "VOIDED", 8), (5, "AMENDED", 9), (1, "ORIGINAL", 1)]]
    crashes = spark.createDataFrame(rows, "CRASH_ID long, REPORT_VERSION int, RPT_STATUS string, LOAD_TS timestamp")
    got = {r.REPORT_VERSION: (r.valid_from.day, r.valid_to and r.valid_to.day) for r in V.crash_state_history(crashes).collect()}
    assert got == {1: (1, 5), 3: (5, 8), 5: (9, None)}
