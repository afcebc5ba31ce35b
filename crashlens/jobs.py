"""Job entry points: each takes a session and the root folder of a crash dataset.

A job loads the tables it needs from ``root`` (``{root}/{table}.parquet``)
and returns one result as a DataFrame. The ten analyses of the report are written
to a folder of their own, as the report does, and read back from it.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.components import vin_linked_crash_groups as _vin_groups
from crashlens.operators.ranking import rank_order
from crashlens.plans import analyses as A
from crashlens.plans import estimates as E
from crashlens.plans import quality as QA
from crashlens.plans import breakdowns as B
from crashlens.plans import comparisons as K
from crashlens.plans import conditions as C
from crashlens.plans import patterns as N
from crashlens.plans import questions as Q
from crashlens.plans import vehicles_and_people as P
from crashlens.plans import versions as V
from crashlens.plans import zones as Z
from crashlens.plans.report import analysis, run_report
from crashlens.plans.risk_models import fatality_risk, injury_risk
from crashlens.plans import table_operations as T
from crashlens.sources.sinks import read_result, roundtrip, write_result
from crashlens.streaming import feeds, surges
from crashlens.schema import ALL_CRASH_TABLES, EXTRACT_TABLES
from crashlens.session import run_folder, shared_folder
from crashlens.sources.tables import CrashDataset


def _data(spark: SparkSession, root: str) -> CrashDataset:
    return CrashDataset(spark, root)


def _reported(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Writes one analysis of the report to a fresh folder and returns the rows written, in their order."""
    tables, out = _extract(spark, root), run_folder(spark, "analyses")
    run_report(spark, tables, out, only=[name])
    return read_result(spark, f"{out}/{name}", "csv", analysis(name).compute(tables).schema)


def male_fatalities(spark: SparkSession, root: str) -> DataFrame:
    """Male person rows whose own death count exceeds two."""
    return _reported(spark, root, "male_fatalities")


def two_wheelers(spark: SparkSession, root: str) -> DataFrame:
    """Unit rows whose body style contains ``MOTORCYCLE`` (case-sensitive)."""
    return _reported(spark, root, "two_wheelers")


def fatal_no_airbag_makes(spark: SparkSession, root: str) -> DataFrame:
    """Top makes by unit-person pairs where the person was killed with no airbag deployed."""
    return _reported(spark, root, "fatal_no_airbag_makes")


def licensed_hit_and_run(spark: SparkSession, root: str) -> DataFrame:
    """One row per pair of a hit-and-run unit and a validly licensed person of its crash."""
    return _reported(spark, root, "licensed_hit_and_run")


def non_female_states(spark: SparkSession, root: str) -> DataFrame:
    """Non-female person rows per driver licence state, all states in rank order."""
    return _reported(spark, root, "non_female_states")


def casualty_makes_3_to_5(spark: SparkSession, root: str) -> DataFrame:
    """Makes ranked third to fifth by summed injuries plus deaths."""
    return _reported(spark, root, "casualty_makes_3_to_5")


def top_ethnicity_by_body_style(spark: SparkSession, root: str) -> DataFrame:
    """For each known body style, the known ethnicity with most unit-person pairs."""
    return _reported(spark, root, "top_ethnicity_by_body_style")


def alcohol_zip_codes(spark: SparkSession, root: str) -> DataFrame:
    """Top driver ZIP codes by alcohol-related unit-person pairs."""
    return _reported(spark, root, "alcohol_zip_codes")


def insured_damage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Damage-unit pairs with no damaged property, liability insurance and damage above level four."""
    return _reported(spark, root, "insured_damage_rows")


def insured_damage_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct crash IDs among the insured damage pairs."""
    d = _data(spark, root)
    return A.insured_damage_crashes(d.damages, d.units)


def top_vehicle_states(spark: SparkSession, root: str) -> DataFrame:
    """The 25 vehicle licence states with most unit rows, integer-like values ignored."""
    return A.top_vehicle_states(_data(spark, root).units)


def top_vehicle_colors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vehicle colours with most unit rows, NULL and ``NA`` excluded."""
    return A.top_vehicle_colors(_data(spark, root).units)


def speeding_makes(spark: SparkSession, root: str) -> DataFrame:
    """Top makes by charge-person-unit triples of one crash."""
    return _reported(spark, root, "speeding_makes")


def body_style_ethnicity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pair counts of every known body style and known ethnicity, ranked within the style."""
    d = _data(spark, root)
    return A.body_style_ethnicity_counts(d.units, d.persons)


# --- breakdowns ----------------------------------------------------------------------------


def casualties_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Every known make with its summed injuries plus deaths and its rank."""
    return B.casualties_by_make(_data(spark, root).units)


def top_makes_per_state(spark: SparkSession, root: str) -> DataFrame:
    """The three most common known makes within each vehicle licence state."""
    return B.top_makes_per_state(_data(spark, root).units)


def makes_frequent_not_injurious(spark: SparkSession, root: str) -> DataFrame:
    """Makes among the ten most common by unit rows but not among the ten with most casualties."""
    return B.makes_frequent_not_injurious(_data(spark, root).units)


def state_code_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle licence state value with its integer reading, if any, and its row count."""
    return B.state_code_parse(_data(spark, root).units)


def charge_text_counts(spark: SparkSession, root: str) -> DataFrame:
    """Charge texts grouped by their case- and spacing-insensitive form, with rows and raw variants."""
    return B.charge_text_counts(_data(spark, root).charges)


def damaged_property_counts(spark: SparkSession, root: str) -> DataFrame:
    """Damaged-property texts grouped by their normal form, with entries and crashes."""
    return B.damaged_property_counts(_data(spark, root).damages)


def speeding_charge_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of speeding-related charges per driver licence state of the charged person."""
    d = _data(spark, root)
    return B.speeding_charge_share_by_state(d.charges, d.persons)


def licence_condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Drivers (crash and unit) holding each licence endorsement and each restriction."""
    d = _data(spark, root)
    return B.licence_condition_counts(d.endorsements, d.restrictions)


def alcohol_fatality_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Fatality rate of persons by ten-year age band and alcohol involvement."""
    d = _data(spark, root)
    return B.alcohol_fatality_by_age_band(d.persons, d.units)


def crash_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per crash with its vehicle, person, fatality, charge and damage counts."""
    d = _data(spark, root)
    return B.crash_summary(d.units, d.persons, d.charges, d.damages)


def unit_driver_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle with its own primary persons; vehicles without a person keep one row."""
    d = _data(spark, root)
    return B.unit_driver_pairs(d.units, d.persons)


def distinct_crashes_per_table(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL crash IDs and rows of each table."""
    d = _data(spark, root)
    return B.distinct_crashes_per_table({t: d.table(t) for t in ALL_CRASH_TABLES})


def pileup_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Crashes with at least ten distinct units, with row, unit and pair counts."""
    d = _data(spark, root)
    return B.pileup_crashes(d.units, d.persons)


def vin_repeat_history(spark: SparkSession, root: str) -> DataFrame:
    """VINs seen in at least two distinct crashes, with crash and make counts."""
    return B.vin_repeat_history(_data(spark, root).units)


# --- the questions as worded -----------------------------------------------------------------


def males_killed_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Crashes in which more than two distinct male persons were killed."""
    return Q.males_killed_crashes(_data(spark, root).persons)


def two_wheeler_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Crashes with at least one two-wheeler, with their number of distinct two-wheeler units."""
    return Q.two_wheeler_crashes(_data(spark, root).units)


def hit_and_run_licensed_units(spark: SparkSession, root: str) -> DataFrame:
    """Hit-and-run vehicles whose own driver held a valid licence type, each once."""
    d = _data(spark, root)
    return Q.hit_and_run_licensed_units(d.units, d.persons)


def no_female_crash_states(spark: SparkSession, root: str) -> DataFrame:
    """Driver licence states ranked by crashes in which no female person was involved."""
    return Q.no_female_crash_states(_data(spark, root).persons)


def alcohol_crash_zips(spark: SparkSession, root: str) -> DataFrame:
    """Top driver ZIP codes by distinct crashes with alcohol as a contributing factor."""
    d = _data(spark, root)
    return Q.alcohol_crash_zips(d.units, d.persons)


def no_property_high_damage_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Crashes with an insured vehicle damaged above level four and no damaged property."""
    d = _data(spark, root)
    return Q.no_property_high_damage_crashes(d.damages, d.units)


def offence_states_top25(spark: SparkSession, root: str) -> DataFrame:
    """The 25 vehicle licence states with the most distinct charges against people in their vehicles."""
    d = _data(spark, root)
    return Q.offence_states_top25(d.charges, d.units)


# --- report versions -----------------------------------------------------------------------


def crash_version_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Writes the current-state crash table to a fresh folder and returns it."""
    path = run_folder(spark, "current_crashes")
    V.current_crashes(_data(spark, root).crashes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def monthly_crash_trend(spark: SparkSession, root: str) -> DataFrame:
    """Current crashes and people killed per UTC calendar month of the crash."""
    d = _data(spark, root)
    return V.monthly_crash_trend(d.crashes, d.persons)


def county_fatality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current crashes, fatal crashes and people killed per reporting county."""
    d = _data(spark, root)
    return V.county_fatality_counts(d.crashes, d.persons)


def late_report_share(spark: SparkSession, root: str) -> DataFrame:
    """Per crash month, the share of first reports loaded more than 30 days after the crash."""
    return V.late_report_share(_data(spark, root).crashes)


def hit_and_run_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Hit-and-run vehicles and crashes per reporting county of current crashes."""
    d = _data(spark, root)
    return V.hit_and_run_by_county(d.crashes, d.units)


def unit_facts_by_month_write(spark: SparkSession, root: str) -> DataFrame:
    """Writes :func:`unit_facts` as Parquet in one folder per crash month, replacing earlier output."""
    d = _data(spark, root)
    return V.write_unit_facts_by_month(d.units, d.crashes, run_folder(spark, "unit_facts_by_month"))


# --- data quality --------------------------------------------------------------------------


def code_book_validation(spark: SparkSession, root: str) -> DataFrame:
    """Values of coded columns that the dictionary does not allow, with their row counts."""
    d = _data(spark, root)
    return QA.code_book_violations({t: d.table(t) for t in QA.CODED_TABLES}, d.code_book)


def extract_dedup_write(spark: SparkSession, root: str) -> DataFrame:
    """Writes each table without its exact repeated rows to a fresh folder; reports the copies removed."""
    d = _data(spark, root)
    return QA.dedup_write({t: d.table(t) for t in ALL_CRASH_TABLES}, run_folder(spark, "dedup"))


def extract_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Splits units and persons into clean and quarantined tables; returns rows per table and outcome."""
    d = _data(spark, root)
    return QA.quarantine({t: d.table(t) for t in QA.ROW_KEYS}, run_folder(spark, "quarantine"))


# --- estimates and groups ------------------------------------------------------------------


def approx_distinct_crashes_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct crashes per make (NULL and ``NA`` are groups), by HyperLogLog++."""
    return E.approx_distinct_crashes_by_make(_data(spark, root).units)


def approx_top_alcohol_zips(spark: SparkSession, root: str) -> DataFrame:
    """Top driver ZIP codes by alcohol-related unit-person pairs, with their counts."""
    d = _data(spark, root)
    return E.approx_top_alcohol_zips(d.units, d.persons)


def approx_age_quantiles_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile age of each make's primary persons."""
    d = _data(spark, root)
    return E.approx_age_quantiles_by_make(d.persons, d.units)


def sampled_casualty_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Casualties (injuries plus deaths) per known make estimated from a Bernoulli row sample."""
    return E.sampled_casualties_by_make(_data(spark, root).units)


def vin_linked_crash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every crash with a non-NULL VIN, its group (smallest crash ID) and the group's size."""
    return _vin_groups(_data(spark, root).units)


# --- the report job and result files -------------------------------------------------------


def _extract(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    d = _data(spark, root)
    return {t: d.table(t) for t in EXTRACT_TABLES}


def crash_report_batch(spark: SparkSession, root: str) -> DataFrame:
    """Runs the whole report into a fresh folder; returns rows written per analysis."""
    return run_report(spark, _extract(spark, root), run_folder(spark, "report"), "csv").summary


def crash_report_resume(spark: SparkSession, root: str) -> DataFrame:
    """Runs the report into a folder of its own for this input, finishing what a stopped run left."""
    tag = re.sub(r"\W+", "-", root).strip("-")
    out = f"{shared_folder(spark)}/crashlens/report-resumable/{tag}"
    return run_report(spark, _extract(spark, root), out, "csv", resume=True).summary


def result_sink_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Writes three results in every format, reads them back and compares."""
    d = _data(spark, root)
    results = {
        "fatal_no_airbag_makes": (A.fatal_no_airbag_makes(d.units, d.persons), rank_order("count", "VEH_MAKE_ID")),
        "non_female_states": (A.non_female_states(d.persons), rank_order("count", "DRVR_LIC_STATE_ID")),
        "insured_damage_rows": (A.insured_damage_rows(d.damages, d.units), None),
    }
    return roundtrip(results, run_folder(spark, "roundtrip"))


# --- streaming ---------------------------------------------------------------------------------
#
# Each streaming job treats the table's Parquet data as its feed, processes
# everything available, stops, and returns what its output holds.


def _feed(root: str, table: str) -> dict:
    """The table as a feed, stored as one file or as a folder of part files.

    Spark takes no single file as a feed, but it takes a pattern, which may match either.
    """
    return {"feed": f"{root}/[{table[0]}]{table[1:]}.parquet"}


def stream_two_wheelers(spark: SparkSession, root: str) -> DataFrame:
    """Streams the units table as a feed; returns the motorcycle unit rows appended to the output."""
    run = run_folder(spark, "stream_two_wheelers")
    feeds.run_two_wheelers(spark, out=f"{run}/out", checkpoint=f"{run}/checkpoint", **_feed(root, "units")).awaitTermination()
    return feeds.read_rows(spark, f"{run}/out", "units")


def stream_vehicle_color_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streams the units table as a feed; returns the running unit count per colour."""
    run = run_folder(spark, "stream_color_counts")
    feeds.run_color_counts(spark, out=f"{run}/out", checkpoint=f"{run}/checkpoint", **_feed(root, "units")).awaitTermination()
    return feeds.read_snapshot(spark, f"{run}/out", feeds.COLOR_COUNTS)


def stream_crash_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Streams the report versions as a feed; returns the current-state crash table it keeps."""
    run = run_folder(spark, "stream_crash_upsert")
    feeds.run_crash_upsert(spark, table=f"{run}/table", checkpoint=f"{run}/checkpoint", **_feed(root, "crashes")).awaitTermination()
    return feeds.read_current_crashes(spark, f"{run}/table")


def stream_daily_crash_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streams the report versions as a feed; returns on-time and late first reports per crash day."""
    run = run_folder(spark, "stream_daily_counts")
    for query in feeds.run_daily_counts(spark, out=f"{run}/out", checkpoint=f"{run}/checkpoint", **_feed(root, "crashes")):
        query.awaitTermination()
    return feeds.read_snapshot(spark, f"{run}/out/current", feeds.DAILY_COUNTS)


def county_surge_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Streams the report versions as a feed; returns the hours in which a county sent unusually many new reports.

    The table is complete, so a clock row after its newest report ends the last hour.
    """
    run, feed = run_folder(spark, "county_surge_alerts"), _feed(root, "crashes")
    newest = _data(spark, root).crashes.agg(F.max("LOAD_TS").alias("newest")).first().newest or datetime(1970, 1, 1)
    surges.write_clock(spark, f"{run}/clock", newest + timedelta(hours=2))
    surges.run_surge_alerts(spark, clock=f"{run}/clock", out=f"{run}/out", checkpoint=f"{run}/checkpoint", **feed).awaitTermination()
    return surges.read_surges(spark, f"{run}/out")


def stream_speeding_makes(spark: SparkSession, root: str) -> DataFrame:
    """Streams the charges as a feed against fixed persons and units; returns the top speeding makes."""
    d = _data(spark, root)
    run = run_folder(spark, "stream_speeding_makes")
    feeds.run_speeding_makes(
        spark, persons=d.persons, units=d.units, out=f"{run}/out", checkpoint=f"{run}/checkpoint",
        **_feed(root, "charges"),
    ).awaitTermination()
    return feeds.read_snapshot(spark, f"{run}/out", feeds.SPEEDING_MAKES).orderBy(
        F.col("count").desc(), F.col("VEH_MAKE_ID").asc_nulls_last()
    )


def stream_licensed_hit_and_run(spark: SparkSession, root: str) -> DataFrame:
    """Streams the units as a feed; returns each hit-and-run unit with a validly licensed driver once."""
    d = _data(spark, root)
    run = run_folder(spark, "stream_licensed_hit_and_run")
    feeds.run_licensed_hit_and_run(
        spark, persons=d.persons, out=f"{run}/out", checkpoint=f"{run}/checkpoint", **_feed(root, "units")
    ).awaitTermination()
    try:
        return spark.read.schema(feeds.FLAGGED_UNITS).parquet(f"{run}/out")
    except AnalysisException:
        return spark.createDataFrame([], feeds.FLAGGED_UNITS)


# --- risk models ---------------------------------------------------------------------------------


def fatality_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of being killed for every held-out person with a known severity."""
    d = _data(spark, root)
    return fatality_risk(d.persons, d.units)


def injury_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of being injured or killed for every held-out person, against not injured."""
    d = _data(spark, root)
    return injury_risk(d.persons, d.units)


# --- single table operations -------------------------------------------------------------


def project(spark: SparkSession, root: str) -> DataFrame:
    """Keeps three named columns of every unit row."""
    return T.project(_data(spark, root).units)


def derive_column(spark: SparkSession, root: str) -> DataFrame:
    """Appends the casualty total (injuries plus deaths; NULL if either is NULL)."""
    return T.derive_column(_data(spark, root).units)


def rename_column(spark: SparkSession, root: str) -> DataFrame:
    """Renames an aggregate: summed deaths per make as ``TOTAL_DEATHS``."""
    return T.rename_column(_data(spark, root).units)


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Removes the citation number and the person number from charges."""
    return T.drop_columns(_data(spark, root).charges)


def filter_equal(spark: SparkSession, root: str) -> DataFrame:
    """Persons killed (exact label)."""
    return T.filter_equal(_data(spark, root).persons)


def filter_not_equal(spark: SparkSession, root: str) -> DataFrame:
    """Persons whose gender is not ``FEMALE``; NULL gender drops out too."""
    return T.filter_not_equal(_data(spark, root).persons)


def filter_above(spark: SparkSession, root: str) -> DataFrame:
    """Persons whose death count exceeds one."""
    return T.filter_above(_data(spark, root).persons)


def filter_text_above(spark: SparkSession, root: str) -> DataFrame:
    """Units whose first damage scale sorts after ``DAMAGED 4`` as text and is a level."""
    return T.filter_text_above(_data(spark, root).units)


def filter_in(spark: SparkSession, root: str) -> DataFrame:
    """Persons holding a valid licence type."""
    return T.filter_in(_data(spark, root).persons)


def filter_not_in(spark: SparkSession, root: str) -> DataFrame:
    """Units with a known body style (sentinels and NULL excluded)."""
    return T.filter_not_in(_data(spark, root).units)


def filter_compound(spark: SparkSession, root: str) -> DataFrame:
    """Insured units with either damage scale above level four, in three-valued logic."""
    return T.filter_compound(_data(spark, root).units)


def drop_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Persons with a driver ZIP code."""
    return T.drop_nulls(_data(spark, root).persons)


def filter_non_integer(spark: SparkSession, root: str) -> DataFrame:
    """Units whose licence state does not read as an integer (NULL included)."""
    return T.filter_non_integer(_data(spark, root).units)


def inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Each person with its own unit's make and body style (crash and unit number)."""
    d = _data(spark, root)
    return T.inner_join(d.persons, d.units)


def three_way_join(spark: SparkSession, root: str) -> DataFrame:
    """Each charge with its person's licence type and its unit's make."""
    d = _data(spark, root)
    return T.three_way_join(d.charges, d.persons, d.units)


def top_n_semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Units whose licence state is among the 25 most common non-integer states."""
    return T.top_n_semi_join(_data(spark, root).units)


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of unit rows."""
    return T.row_count(_data(spark, root).units)


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Person rows per driver licence state; NULL is a group."""
    return T.group_count_by_state(_data(spark, root).persons)


def pair_count(spark: SparkSession, root: str) -> DataFrame:
    """Unit rows per body style and colour."""
    return T.pair_count(_data(spark, root).units)


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Summed injury counts per make, NULLs skipped."""
    return T.group_sum(_data(spark, root).units)


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct crash IDs with a damages entry."""
    return T.distinct_keys(_data(spark, root).damages)


def distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct crashes with a damages entry."""
    return T.distinct_count(_data(spark, root).damages)


def rank_in_group(spark: SparkSession, root: str) -> DataFrame:
    """Colours ranked within each body style by unit rows, ties by colour."""
    return T.rank_in_group(_data(spark, root).units)


def top_per_group(spark: SparkSession, root: str) -> DataFrame:
    """The most common colour of each body style."""
    return T.top_per_group_colour(_data(spark, root).units)


def sort_desc(spark: SparkSession, root: str) -> DataFrame:
    """Makes in descending order of unit rows, ties by make, NULL last."""
    return T.sort_desc(_data(spark, root).units)


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten makes with most unit rows."""
    return T.top_k_makes(_data(spark, root).units)


def top_one(spark: SparkSession, root: str) -> DataFrame:
    """The driver licence state with most person rows."""
    return T.top_one(_data(spark, root).persons)


def rank_slice(spark: SparkSession, root: str) -> DataFrame:
    """Makes ranked third to fifth by unit rows."""
    return T.rank_slice_makes(_data(spark, root).units)


def except_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Known makes among the top five by rows but not among the top two (set difference)."""
    return T.except_distinct(_data(spark, root).units)


def text_contains(spark: SparkSession, root: str) -> DataFrame:
    """Units whose first contributing factor mentions speed (case-sensitive)."""
    return T.text_contains(_data(spark, root).units)


def add_columns(spark: SparkSession, root: str) -> DataFrame:
    """Injured plus killed count of each person row; NULL if either is NULL."""
    return T.add_columns(_data(spark, root).persons)


def lenient_int_cast(spark: SparkSession, root: str) -> DataFrame:
    """Licence state of every unit row read as an integer, NULL when it is not one."""
    return T.lenient_int_cast(_data(spark, root).units)


def dataset_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads the six extract tables with declared types; one row per table with its size."""
    return T.dataset_load(_extract(spark, root))


def result_sink(spark: SparkSession, root: str) -> DataFrame:
    """Writes the top vehicle states as one CSV file with a header and reads it back."""
    result = A.top_vehicle_states(_data(spark, root).units)
    path = f"{run_folder(spark, 'result_sink')}/top_vehicle_states"
    write_result(result, path, "csv", ranked=True)
    return read_result(spark, path, "csv", result.schema)


# --- crash conditions and occupant outcomes ------------------------------------------------


def crash_conditions_fatality_rate(spark: SparkSession, root: str) -> DataFrame:
    """Current crashes, fatal crashes and the fatal share per weather and light condition."""
    d = _data(spark, root)
    return C.crash_conditions_fatality_rate(d.crashes, d.persons)


def restraint_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Persons, killed and hurt (injured or killed) with their rates per restraint, airbag and ejection."""
    return C.restraint_outcomes(_data(spark, root).persons)


def speed_limit_severity(spark: SparkSession, root: str) -> DataFrame:
    """Persons, killed and hurt per ten-mile speed-limit band of the current crash report."""
    d = _data(spark, root)
    return C.speed_limit_severity(d.crashes, d.persons)


def county_hit_and_run_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hit-and-run vehicles and crashes per reporting county and month of current crash reports."""
    d = _data(spark, root)
    return C.county_hit_and_run_trend(d.crashes, d.units)


def pedestrian_crash_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Current crashes with a pedestrian or cyclist per city and light condition, ranked."""
    d = _data(spark, root)
    return C.pedestrian_crash_hotspots(d.crashes, d.units, d.persons)


def make_model_year_casualties(spark: SparkSession, root: str) -> DataFrame:
    """Unit rows and casualties per known make and model year; implausible years together as NULL."""
    return C.make_model_year_casualties(_data(spark, root).units)


def report_amendment_changes(spark: SparkSession, root: str) -> DataFrame:
    """How often a later report version changes each crash attribute from the version before it."""
    return V.report_amendment_changes(_data(spark, root).crashes)


def driver_age_speeding_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of speeding-related charges per ten-year age band of the charged person."""
    d = _data(spark, root)
    return C.driver_age_speeding_share(d.charges, d.persons)


def night_crash_share_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Share of current crashes in the dark per reporting county and month."""
    return C.night_crash_share_by_county(_data(spark, root).crashes)


# --- histories, hours, repeat vehicles and publication -------------------------------------


def _written(spark: SparkSession, result: DataFrame, job: str) -> DataFrame:
    """Writes a result to a fresh folder as Parquet and returns the written rows."""
    path = run_folder(spark, job)
    result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def crash_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the table of report versions with the time each was in force."""
    return _written(spark, V.crash_state_history(_data(spark, root).crashes), "crash_state_history")


def fatal_crash_hours(spark: SparkSession, root: str) -> DataFrame:
    """Current and fatal crashes per weekday and hour."""
    d = _data(spark, root)
    return V.fatal_crash_hours(d.crashes, d.persons)


def repeat_vehicle_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Casualties in crashes of vehicles seen in several crashes, against those seen once."""
    return P.repeat_vehicle_outcomes(_data(spark, root).units)


def person_public_release(spark: SparkSession, root: str) -> DataFrame:
    """Writes the person table for publication, in which nobody stands out."""
    return _written(spark, P.person_public_release(_data(spark, root).persons), "person_public_release")


# --- consistency, revisions and patterns ---------------------------------------------------


def cross_table_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Checks parents and death counts across the tables; writes the failing rows' keys and returns the counts."""
    d = _data(spark, root)
    return QA.table_consistency({t: d.table(t) for t in QA.CHECKED_COLUMNS}, run_folder(spark, "consistency"))


def crash_count_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each month's crash count as it was known at the end of every later month."""
    return V.crash_count_revisions(_data(spark, root).crashes)


def crash_black_spots(spark: SparkSession, root: str) -> DataFrame:
    """For every located current crash, the crashes and fatal crashes within 500 metres."""
    d = _data(spark, root)
    return N.crash_black_spots(d.crashes, d.persons)


def crash_factor_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Frequent combinations of contributing factors, weather and light, and how much deadlier they are."""
    d = _data(spark, root)
    return N.factor_combinations(_written(spark, N.crash_circumstances(d.crashes, d.units, d.persons), "crash_circumstances"))


def secondary_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Current crashes within two hours and two kilometres after another one."""
    return N.secondary_crashes(_data(spark, root).crashes)


def crash_zones(spark: SparkSession, root: str) -> DataFrame:
    """Connected areas with many crashes; writes the zone of every crash that has one."""
    d = _data(spark, root)
    return Z.crash_zones(d.crashes, d.persons, run_folder(spark, "crash_zones"))


# --- comparisons and periods ---------------------------------------------------------------


def county_risk_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Counties by people killed per crash, with rates that chance in small counties doesn't distort."""
    d = _data(spark, root)
    return K.county_risk_ranking(d.crashes, d.persons)


def restraint_effect(spark: SparkSession, root: str) -> DataFrame:
    """Odds of being killed with each restraint against none, compared within like crashes."""
    d = _data(spark, root)
    return K.restraint_effect(d.persons, d.units, d.crashes)


def county_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady crash numbers per county."""
    return K.county_trend_breaks(_data(spark, root).crashes)


def distinct_vehicles_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Stores daily summaries of the vehicles in crashes; estimates distinct vehicles of every range of months from them."""
    d = _data(spark, root)
    path = run_folder(spark, "daily_vehicles")
    E.write_daily_vehicles(d.units, d.crashes, path)
    return E.distinct_vehicles(spark, path)
