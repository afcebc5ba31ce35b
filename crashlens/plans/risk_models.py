"""Injury and fatality risk of a crash's primary persons, learned with Spark ML.

A person is joined to its own unit (same crash and unit number); exact
repeated rows count once. Features are the coded person and vehicle
attributes (one-hot encoded, with NULL as its own level and a bucket for
labels unseen in training) and the numeric age, blood-alcohol result and
model year, each with a missing-value flag. Keys, the outcome label and all
injury and death counts are never features. Persons of crashes whose ID is
divisible by five are held out for scoring; the others train a logistic
regression. Fitting and scoring are distributed: the encoders' vocabularies
are the few dozen labels of each coded column, and the optimiser aggregates
gradients over partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.plans.breakdowns import PERSON_KEY, UNIT_KEY, distinct_persons, distinct_units
from crashlens.session import run_folder

PERSON_CODES = (
    "PRSN_TYPE_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_EJCT_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID",
    "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_CLS_ID",
)
UNIT_CODES = (
    "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "FIN_RESP_TYPE_ID",
    "VEH_DMAG_AREA_1_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_AREA_2_ID", "VEH_DMAG_SCL_2_ID",
    "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "VEH_TRVL_DIR_ID", "VEH_COLOR_ID",
)
NUMBERS = ("PRSN_AGE", "PRSN_BAC_TEST_RSLT", "VEH_MOD_YEAR")

MISSING = "<NULL>"


def person_vehicle_rows(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Each distinct person with its own unit's attributes (NULL when the unit is absent).

    Both tables are shuffled once, by unit: repeated rows are removed and rows joined where they are then.
    """
    persons, units = (table.repartition(*UNIT_KEY) for table in (persons, units))
    people = distinct_persons(persons, "PRSN_INJRY_SEV_ID", *PERSON_CODES, "PRSN_AGE", "PRSN_BAC_TEST_RSLT")
    vehicles = distinct_units(units, *UNIT_CODES, "VEH_MOD_YEAR")
    return people.join(vehicles, list(UNIT_KEY), "left")


def _features(df: DataFrame) -> DataFrame:
    codes = [F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in PERSON_CODES + UNIT_CODES]
    year = F.col("VEH_MOD_YEAR")
    plausible_year = ~year.isin(0, 9999)
    numbers = [
        F.coalesce(F.col("PRSN_AGE").cast("double"), F.lit(0.0)).alias("age"),
        F.col("PRSN_AGE").isNull().cast("double").alias("age_missing"),
        F.coalesce(F.col("PRSN_BAC_TEST_RSLT"), F.lit(0.0)).alias("bac"),
        F.col("PRSN_BAC_TEST_RSLT").isNull().cast("double").alias("bac_missing"),
        F.when(plausible_year, year - F.lit(2000)).otherwise(F.lit(0)).cast("double").alias("model_year"),
        F.coalesce(~plausible_year, F.lit(True)).cast("double").alias("model_year_missing"),
    ]
    keep = [c for c in df.columns if c not in PERSON_CODES + UNIT_CODES + NUMBERS]
    return df.select(*keep, *codes, *numbers)


NUMERIC_FEATURES = ("age", "age_missing", "bac", "bac_missing", "model_year", "model_year_missing")


def risk_pipeline(label: str = "label", reg: float = 0.01) -> Pipeline:
    """Index and one-hot encode the coded columns, assemble, fit a logistic regression."""
    cols = list(PERSON_CODES + UNIT_CODES)
    indexed = [f"{c}_idx" for c in cols]
    encoded = [f"{c}_vec" for c in cols]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=cols, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=True),
            VectorAssembler(inputCols=encoded + list(NUMERIC_FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                               maxIter=100),
        ]
    )


def held_out(col: str = "CRASH_ID") -> Column:
    """The scoring split: crashes whose ID is divisible by five."""
    return F.col(col) % 5 == 0


def _risk(
    persons: DataFrame, units: DataFrame, positive: Column, negative: Column, out: str, model_dir: str | None
) -> DataFrame:
    rows = person_vehicle_rows(persons, units).where(
        F.col("PRSN_INJRY_SEV_ID").isNotNull() & ~F.col("PRSN_INJRY_SEV_ID").isin(list(S.UNKNOWN_SEVERITIES))
    )
    # Encoders, training and scoring each read these rows, so they are joined once and stored.
    joined = _features(rows.where(positive | negative)).withColumn("label", positive.cast("double"))
    stored = run_folder(persons.sparkSession, f"{out}-rows")
    joined.write.parquet(stored)
    labelled = persons.sparkSession.read.schema(joined.schema).parquet(stored)
    train = labelled.where(~held_out())
    test = labelled.where(held_out())
    if train.isEmpty() or test.isEmpty():
        return test.select(*PERSON_KEY, F.lit(None).cast("double").alias(out)).limit(0)
    fitted: PipelineModel = risk_pipeline().fit(train)
    # The fitted model is kept in the shared folder and scoring uses the saved
    # copy. A loaded model has no training summary, which holds the session
    # and could not be shipped to tasks once the session has observed metrics.
    path = model_dir or run_folder(persons.sparkSession, f"{out}-model")
    fitted.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(test)
    return scored.select(
        *PERSON_KEY, vector_to_array("probability").getItem(1).alias(out)
    )


def fatality_risk(persons: DataFrame, units: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Probability of being killed for every held-out person with a known severity.

    The fitted pipeline is saved to ``model_dir`` (a fresh folder under the
    shared folder when not given).
    """
    sev = F.col("PRSN_INJRY_SEV_ID")
    return _risk(persons, units, sev == S.KILLED, sev != S.KILLED, "p_killed", model_dir)


def injury_risk(persons: DataFrame, units: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Probability of being injured or killed for every held-out person, against not injured."""
    sev = F.col("PRSN_INJRY_SEV_ID")
    return _risk(persons, units, sev.isin(list(S.INJURED_OR_KILLED)), sev == S.NOT_INJURED, "p_injured", model_dir)
