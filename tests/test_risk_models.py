"""Risk models: one probability per held-out person, and held-out ROC AUC above the bar."""

import pandas as pd
import pytest

from crashlens import jobs
from crashlens.plans.risk_models import held_out, person_vehicle_rows
from crashlens.sources.tables import CrashDataset

from conftest import duck

INJURED = ("POSSIBLE INJURY", "NON-INCAPACITATING INJURY", "INCAPACITATING INJURY", "KILLED")


def _auc(scores: pd.Series, labels: pd.Series) -> float:
    """ROC AUC by the rank-sum (Mann-Whitney) formula, ties averaged."""
    ranks = scores.rank()
    pos = int(labels.sum())
    neg = len(labels) - pos
    return float((ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))


def _truth(root):
    return duck(root).execute(
        "SELECT DISTINCT ON (CRASH_ID, UNIT_NBR, PRSN_NBR) CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID "
        "FROM persons WHERE CRASH_ID % 5 = 0 AND PRSN_INJRY_SEV_ID NOT IN ('UNKNOWN', 'NA')"
    ).df()


@pytest.mark.parametrize(
    "job,col,positive,bar,min_pos",
    [
        (jobs.fatality_risk_model, "p_killed", ("KILLED",), 0.72, 100),
        (jobs.injury_risk_model, "p_injured", INJURED, 0.60, 1000),
    ],
    ids=["fatality", "injury"],
)
def test_risk_model_scores_held_out_persons(spark, data_dir, job, col, positive, bar, min_pos):
    root = f"{data_dir}/sf0.1"
    scored = job(spark, root)
    assert scored.where(~held_out()).count() == 0
    got = scored.toPandas()
    truth = _truth(root)
    merged = truth.merge(got, on=["CRASH_ID", "UNIT_NBR", "PRSN_NBR"], how="left")
    assert len(got) == len(truth) and merged[col].notna().all()
    assert got[col].between(0, 1).all()
    labels = merged.PRSN_INJRY_SEV_ID.isin(positive).astype(int)
    assert labels.sum() >= min_pos
    assert _auc(merged[col], labels) >= bar


def test_model_scores_after_an_observed_write(spark, data_dir, tmp_path):
    from crashlens.sources.sinks import write_result

    write_result(spark.range(3), str(tmp_path / "observed"), "parquet")
    scored = jobs.injury_risk_model(spark, f"{data_dir}/sf0.01")
    assert scored.count() == len(_truth(f"{data_dir}/sf0.01"))


@pytest.mark.parametrize("job", [jobs.fatality_risk_model, jobs.injury_risk_model], ids=lambda job: job.__name__)
def test_scores_come_from_stored_rows(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_rows_are_shuffled_once_per_table(spark, data_dir):
    tables = CrashDataset(spark, f"{data_dir}/sf0.01")
    rows = person_vehicle_rows(tables.persons.hint("merge"), tables.units)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
