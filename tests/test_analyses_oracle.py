"""The ten analyses against their SQL statements, on generated and odd data."""

import pytest

from crashlens import jobs
from crashlens.plans import analyses as A

from conftest import assert_matches_sql

CASES = [
    (jobs.male_fatalities, A.MALE_FATALITIES_SQL, False),
    (jobs.two_wheelers, A.TWO_WHEELERS_SQL, False),
    (jobs.fatal_no_airbag_makes, A.FATAL_NO_AIRBAG_MAKES_SQL, True),
    (jobs.licensed_hit_and_run, A.LICENSED_HIT_AND_RUN_SQL, False),
    (jobs.non_female_states, A.NON_FEMALE_STATES_SQL, True),
    (jobs.casualty_makes_3_to_5, A.CASUALTY_MAKES_3_TO_5_SQL, True),
    (jobs.top_ethnicity_by_body_style, A.TOP_ETHNICITY_BY_BODY_STYLE_SQL, True),
    (jobs.alcohol_zip_codes, A.ALCOHOL_ZIP_CODES_SQL, True),
    (jobs.insured_damage_rows, A.INSURED_DAMAGE_ROWS_SQL, False),
    (jobs.insured_damage_crashes, A.INSURED_DAMAGE_CRASHES_SQL, False),
    (jobs.top_vehicle_states, A.TOP_VEHICLE_STATES_SQL, True),
    (jobs.top_vehicle_colors, A.TOP_VEHICLE_COLORS_SQL, True),
    (jobs.speeding_makes, A.SPEEDING_MAKES_SQL, True),
    (jobs.body_style_ethnicity_counts, A.BODY_STYLE_ETHNICITY_COUNTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analysis_matches_sql(spark, data_dir, job, sql, ordered, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, root), sql, root, ordered=ordered)
