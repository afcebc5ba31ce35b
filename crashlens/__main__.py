"""Command line: run the crash report or any single query.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/crashlens --py-files crashlens.zip \
        crashlens/__main__.py report --root /data/extract --out /out/report
    python -m crashlens report --root /data/extract --out /out/report --format parquet --resume
    python -m crashlens report --csv units=/in/units.csv --csv persons=/in/persons.csv ... --out /out/report \
        --result speeding_makes=/out/speeding
    python -m crashlens query speeding_makes --root /data/extract [--out /out/speeding --format csv]
    python -m crashlens list

``report`` writes the ten analyses and prints each answer as JSON. ``query`` runs one job of
``crashlens.jobs`` and shows its result, or writes it when ``--out`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from crashlens import jobs
from crashlens.plans.report import ANALYSIS_NAMES, run_csv_report, run_report
from crashlens.schema import EXTRACT_TABLES
from crashlens.sources.sinks import FORMATS, write_result
from crashlens.sources.tables import CrashDataset


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run the ten-analysis crash report")
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--root", help="folder holding {table}.parquet")
    source.add_argument("--csv", action="append", metavar="TABLE=PATH", help="the CSV extract of one table; give all six")
    rep.add_argument("--out", required=True, help="output root; one folder per analysis")
    rep.add_argument("--format", default="csv", choices=FORMATS)
    rep.add_argument("--result", action="append", default=[], metavar="NAME=PATH", help="a folder of its own for one result")
    rep.add_argument("--multi-line", action="store_true", help="texts of the CSV extracts may hold line breaks")
    rep.add_argument("--resume", action="store_true", help="make the run restartable; skip results a stopped one completed")
    one = sub.add_parser("query", help="run one query")
    one.add_argument("name", choices=_job_names())
    one.add_argument("--root", required=True)
    one.add_argument("--out", help="write the result here instead of showing it")
    one.add_argument("--format", default="csv", choices=FORMATS)
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0
    if args.command == "report" and args.csv:
        paths = dict(item.partition("=")[::2] for item in args.csv)
        if set(paths) != set(EXTRACT_TABLES) or not all(paths.values()):
            parser.error(f"--csv needs one path for each of {', '.join(EXTRACT_TABLES)}")
    if args.command == "report":
        results = dict(item.partition("=")[::2] for item in args.result)
        if not set(results) <= {*ANALYSIS_NAMES, "insured_damage_crashes"} or not all(results.values()):
            parser.error(f"--result takes NAME=PATH with one of {', '.join(ANALYSIS_NAMES)}, insured_damage_crashes")
    spark = SparkSession.builder.appName(f"crashlens-{args.command}").getOrCreate()
    if args.command == "report":
        if args.csv:
            result = run_csv_report(spark, paths, args.out, args.format, args.resume, results, args.multi_line)
        else:
            data = CrashDataset(spark, args.root)
            tables = {t: data.table(t) for t in EXTRACT_TABLES}
            result = run_report(spark, tables, args.out, args.format, args.resume, paths=results)
        print(json.dumps(result.answers, indent=2, default=str))
        return 0
    df = getattr(jobs, args.name)(spark, args.root)
    if args.out:
        rows = write_result(df, args.out, args.format)
        print(json.dumps({"query": args.name, "rows_written": rows, "path": args.out}))
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
