"""The crash report job: ten analyses, each written to its own folder, with answers.

The job loads the six extract tables with declared types (columns bound by
name, a missing required column fails before anything runs), computes the
ten analyses as lazy plans and writes each result to ``{out_root}/{name}``,
replacing earlier output. Every analysis also yields its answer: a row
count, the first key, a key list, or, for the insured damage pairs, the
distinct crash IDs (written to ``{out_root}/insured_damage_crashes``) with
their number. Answers come from the write itself (observed row counts) or
from the small ranked files just written, so they always agree with the
files and no plan runs twice.

Restarts. Runs started with ``resume=True`` can be continued: a result is marked complete
only after its folder is fully written. A small marker table under ``{out_root}/_report/done/{name}``
records the run it belongs to, its row count and its answer. The next such run
with the same arguments skips results marked complete by
the same run and rewrites every other folder in overwrite mode, which
replaces anything a stopped write left behind. A finished run is closed, and a
run over other input files (by name, size and time) never continues an older one. A
new run has a new id, so markers of older runs are ignored. Other runs list no files and write no records.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crashlens.operators.ranking import rank_order
from crashlens.plans import analyses as A
from crashlens.schema import EXTRACT_TABLES
from crashlens.sources.sinks import read_result, write_result
from crashlens.sources.tables import read_csv_table


@dataclass(frozen=True)
class Analysis:
    """One result of the report: how to compute it, how it is written, what it answers."""

    name: str
    compute: Callable[[dict[str, DataFrame]], DataFrame]
    ranked: bool
    answer: str  # "count", "first_key", "keys", "table" or "crash_ids"
    key: str | None = None
    measure: str | None = None

    def order(self) -> list[Column] | None:
        """Rank order of a ranked result: measure descending, key ascending, NULL last."""
        if not self.ranked:
            return None
        if self.measure is None:
            return [F.col(self.key).asc_nulls_last()]
        return rank_order(self.measure, self.key)


ANALYSES: tuple[Analysis, ...] = (
    Analysis("male_fatalities", lambda t: A.male_fatalities(t["persons"]), False, "count"),
    Analysis("two_wheelers", lambda t: A.two_wheelers(t["units"]), False, "count"),
    Analysis("fatal_no_airbag_makes", lambda t: A.fatal_no_airbag_makes(t["units"], t["persons"]), True, "keys",
             "VEH_MAKE_ID", "count"),
    Analysis("licensed_hit_and_run", lambda t: A.licensed_hit_and_run(t["units"], t["persons"]), False, "count"),
    Analysis("non_female_states", lambda t: A.non_female_states(t["persons"]), True, "first_key",
             "DRVR_LIC_STATE_ID", "count"),
    Analysis("casualty_makes_3_to_5", lambda t: A.casualty_makes_ranked(t["units"]), True, "keys", "VEH_MAKE_ID",
             "TOTAL_CASUALTIES_AGG"),
    Analysis("top_ethnicity_by_body_style", lambda t: A.top_ethnicity_by_body_style(t["units"], t["persons"]), True,
             "table", "VEH_BODY_STYL_ID"),
    Analysis("alcohol_zip_codes", lambda t: A.alcohol_zip_codes(t["units"], t["persons"]), True, "keys", "DRVR_ZIP",
             "count"),
    Analysis("insured_damage_rows", lambda t: A.insured_damage_rows(t["damages"], t["units"]), False, "crash_ids"),
    Analysis("speeding_makes", lambda t: A.speeding_makes(t["charges"], t["persons"], t["units"]), True, "keys",
             "VEH_MAKE_ID", "count"),
)

ANALYSIS_NAMES = tuple(a.name for a in ANALYSES)


def analysis(name: str) -> Analysis:
    """The analysis of this name."""
    return next(a for a in ANALYSES if a.name == name)


CRASH_IDS = StructType([StructField("CRASH_ID", LongType())])


@dataclass
class ReportResult:
    """Rows written per analysis (as a DataFrame) and each analysis's answer."""

    summary: DataFrame
    answers: dict[str, object]
    skipped: tuple[str, ...]
    row_counts: dict[str, int]
    fmt: str

    def answer_rows(self) -> DataFrame:
        """The answers as text: ``(analysis, item, answer)``.

        A count has the item ``count``, a ranked key its rank and an ethnicity its body style. The insured damage pairs give the
        number of their crashes and each crash ID, as item and answer. An empty ranked result has no row.
        """
        spark, rows, ids = self.summary.sparkSession, [], None
        for a in (analysis(name) for name in self.answers):
            answer = self.answers[a.name]
            if a.answer == "count":
                rows.append((a.name, "count", str(answer)))
            elif a.answer == "crash_ids":
                rows.append((a.name, "count", str(answer["count"])))
                text = F.col("CRASH_ID").cast("string")
                ids = read_result(spark, answer["crash_ids_path"], self.fmt, CRASH_IDS).select(
                    F.lit(a.name).alias("analysis"), text.alias("item"), text.alias("answer")
                )
            elif a.answer == "table":
                rows += [(a.name, row["VEH_BODY_STYL_ID"], row["PRSN_ETHNICITY_ID"]) for row in answer]
            elif self.row_counts[a.name]:
                keys = answer if a.answer == "keys" else [answer]
                rows += [(a.name, str(rank), key) for rank, key in enumerate(keys, 1)]
        given = spark.createDataFrame(rows, "analysis string, item string, answer string")
        return given.unionAll(ids) if ids is not None else given


def _marker_path(out_root: str, name: str) -> str:
    return f"{out_root}/_report/done/{name}"


def _read_json_rows(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.json(path).collect()
    except AnalysisException:
        return []


def _answer_of(
    spark: SparkSession,
    analysis: Analysis,
    path: str,
    fmt: str,
    rows: int,
    ids_path: str,
    tables: dict[str, DataFrame],
) -> object:
    if analysis.answer == "count":
        return rows
    if analysis.answer == "crash_ids":
        # The distinct crashes follow from two semi-joins on crash IDs; reading
        # the written pairs back would re-parse the largest output of the report.
        n = write_result(A.insured_damage_crashes(tables["damages"], tables["units"]), ids_path, fmt)
        return {"count": n, "crash_ids_path": ids_path}
    # Ranked results are single files in rank order, and small: a top list, or one row per body style.
    written = read_result(spark, path, fmt, analysis.compute(tables).schema)
    if analysis.answer == "table":
        return [r.asDict() for r in written.collect()]
    if analysis.answer == "first_key":
        first = written.take(1)
        return first[0][analysis.key] if first else None
    return [r[analysis.key] for r in written.take(rows)]


def _input_state(tables: dict[str, DataFrame]) -> str:
    """A digest of the names, sizes and times of all input files."""
    files = sorted({file for table in tables.values() for file in table.inputFiles()})
    if not files:
        return ""
    listed = next(iter(tables.values())).sparkSession.read.format("binaryFile").load(files)
    state = listed.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(F.bit_xor("h"), F.count("h")).first()
    return f"{state[0]}:{state[1]}"


def run_report(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_root: str,
    fmt: str = "csv",
    resume: bool = False,
    only: Sequence[str] | None = None,
    concurrency: int = 4,
    paths: dict[str, str] | None = None,
) -> ReportResult:
    """Computes and writes the ten analyses (or those named in ``only``) under ``out_root``.

    ``paths`` gives results folders of their own; it may also name ``insured_damage_crashes``, the list of crash IDs.

    The analyses are independent, so up to ``concurrency`` of them are
    submitted at once from separate threads; Spark's scheduler interleaves
    their jobs, which keeps executors busy while one analysis waits on a
    small final stage.
    """
    out_root = out_root.rstrip("/")
    chosen = [a for a in ANALYSES if only is None or a.name in only]
    folders = {name: f"{out_root}/{name}" for name in (*ANALYSIS_NAMES, "insured_damage_crashes")}
    unknown = (set(only or ()) - set(ANALYSIS_NAMES)) | (set(paths or ()) - set(folders))
    folders |= paths or {}
    if unknown:
        raise ValueError(f"unknown analyses {sorted(unknown)}")

    run_path = f"{out_root}/_report/run"
    inputs = _input_state(tables) if resume else ""

    def record_run(finished: bool) -> None:
        spark.createDataFrame(
            [(run_id, fmt, inputs, finished)], "run_id string, fmt string, inputs string, finished boolean"
        ).coalesce(1).write.mode("overwrite").json(run_path)

    run_id = None
    if resume:
        previous = _read_json_rows(spark, run_path)
        if previous and previous[0].asDict() == {
            "run_id": previous[0]["run_id"], "fmt": fmt, "inputs": inputs, "finished": False
        }:
            run_id = previous[0]["run_id"]
    if run_id is None:
        run_id = uuid.uuid4().hex
        if resume:
            record_run(finished=False)

    def run_one(analysis: Analysis) -> tuple[int, object, bool]:
        marker = _marker_path(out_root, analysis.name)
        done = [r for r in _read_json_rows(spark, marker) if r["run_id"] == run_id] if resume else []
        if done:
            return int(done[0]["rows"]), json.loads(done[0]["answer"]), True
        path = folders[analysis.name]
        rows = write_result(analysis.compute(tables), path, fmt, ranked=analysis.ranked, order=analysis.order())
        answer = _answer_of(spark, analysis, path, fmt, rows, folders["insured_damage_crashes"], tables)
        if resume:
            spark.createDataFrame(
                [(run_id, analysis.name, rows, json.dumps(answer, default=str))],
                "run_id string, analysis string, rows bigint, answer string",
            ).coalesce(1).write.mode("overwrite").json(marker)
        return rows, answer, False

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        outcomes = list(pool.map(run_one, chosen))

    if resume and len(chosen) == len(ANALYSES):
        record_run(finished=True)
    counts = [(a.name, rows) for a, (rows, _, _) in zip(chosen, outcomes)]
    answers = {a.name: answer for a, (_, answer, _) in zip(chosen, outcomes)}
    skipped = tuple(a.name for a, (_, _, was_done) in zip(chosen, outcomes) if was_done)
    summary = spark.createDataFrame(counts, "analysis string, row_count bigint")
    return ReportResult(summary, answers, skipped, dict(counts), fmt)


def run_csv_report(
    spark: SparkSession, inputs: dict[str, str], out_root: str, fmt: str = "csv", resume: bool = False,
    paths: dict[str, str] | None = None, multi_line: bool = False,
) -> ReportResult:
    """Runs the report over raw CSV extracts; ``inputs`` names the path of each table.

    ``multi_line`` is for extracts whose texts hold line breaks; see :func:`crashlens.sources.tables.read_csv_table`.
    """
    tables = {table: read_csv_table(spark, inputs[table], table, multi_line) for table in EXTRACT_TABLES}
    return run_report(spark, tables, out_root, fmt, resume, paths=paths)


REPORT_ROW_COUNTS_SQL = f"""
SELECT 'male_fatalities' AS analysis, COUNT(*) AS row_count FROM ({A.MALE_FATALITIES_SQL})
UNION ALL SELECT 'two_wheelers', COUNT(*) FROM ({A.TWO_WHEELERS_SQL})
UNION ALL SELECT 'fatal_no_airbag_makes', COUNT(*) FROM ({A.FATAL_NO_AIRBAG_MAKES_SQL})
UNION ALL SELECT 'licensed_hit_and_run', COUNT(*) FROM ({A.LICENSED_HIT_AND_RUN_SQL})
UNION ALL SELECT 'non_female_states', COUNT(*) FROM ({A.NON_FEMALE_STATES_SQL})
UNION ALL SELECT 'casualty_makes_3_to_5', COUNT(*) FROM ({A.CASUALTY_MAKES_3_TO_5_SQL})
UNION ALL SELECT 'top_ethnicity_by_body_style', COUNT(*) FROM ({A.TOP_ETHNICITY_BY_BODY_STYLE_SQL})
UNION ALL SELECT 'alcohol_zip_codes', COUNT(*) FROM ({A.ALCOHOL_ZIP_CODES_SQL})
UNION ALL SELECT 'insured_damage_rows', COUNT(*) FROM ({A.INSURED_DAMAGE_ROWS_SQL})
UNION ALL SELECT 'speeding_makes', COUNT(*) FROM ({A.SPEEDING_MAKES_SQL})
"""

#: What :meth:`ReportResult.answer_rows` returns for the whole report.
REPORT_ANSWERS_SQL = "\nUNION ALL\n".join([
    *(f"SELECT '{name}' AS analysis, 'count' AS item, CAST(COUNT(*) AS VARCHAR) AS answer FROM ({sql})" for name, sql in {
        "male_fatalities": A.MALE_FATALITIES_SQL, "two_wheelers": A.TWO_WHEELERS_SQL, "licensed_hit_and_run": A.LICENSED_HIT_AND_RUN_SQL,
        "insured_damage_rows": A.INSURED_DAMAGE_CRASHES_SQL}.items()),
    *(f"""SELECT '{name}', CAST(pos AS VARCHAR), {key} FROM (
  SELECT {key}, ROW_NUMBER() OVER (ORDER BY {measure} DESC, {key} NULLS LAST) AS pos FROM ({sql})) WHERE pos <= {most}"""
      for name, key, measure, sql, most in [
          ("fatal_no_airbag_makes", "VEH_MAKE_ID", "count", A.FATAL_NO_AIRBAG_MAKES_SQL, 5),
          ("non_female_states", "DRVR_LIC_STATE_ID", "count", A.NON_FEMALE_STATES_SQL, 1),
          ("casualty_makes_3_to_5", "VEH_MAKE_ID", "TOTAL_CASUALTIES_AGG", A.CASUALTY_MAKES_3_TO_5_SQL, 3),
          ("alcohol_zip_codes", "DRVR_ZIP", "count", A.ALCOHOL_ZIP_CODES_SQL, 5),
          ("speeding_makes", "VEH_MAKE_ID", "count", A.SPEEDING_MAKES_SQL, 5)]),
    f"SELECT 'top_ethnicity_by_body_style', VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM ({A.TOP_ETHNICITY_BY_BODY_STYLE_SQL})",
    f"SELECT 'insured_damage_rows', CAST(CRASH_ID AS VARCHAR), CAST(CRASH_ID AS VARCHAR) FROM ({A.INSURED_DAMAGE_CRASHES_SQL})",
])
