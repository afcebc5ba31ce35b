"""Turning raw CSV extracts into typed columnar tables.

Each table arrives as a folder of CSV files with a header, columns in any
order. The ingest reads every field as text, binds columns by header name,
casts them to the declared types (a value that does not parse becomes NULL)
and writes one Parquet table per input. Unknown extra columns pass through
as text. Row counts are observed during the single read-and-write pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import SCHEMAS
from crashlens.sources.tables import UNQUOTED_EMPTY_ONLY, conform, read_csv_inferred


def _raw_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", UNQUOTED_EMPTY_ONLY)
        .option("multiLine", multi_line)
        .csv(path)
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both tables hold the same rows, each equally often, in the columns of ``b``.

    Every value of every row goes into four 64-bit hashes, whose sums over the table are compared with no row leaving its task.
    Different tables agree in all four by a chance of about 1 in 2^250.
    """

    def sums(df: DataFrame) -> tuple:
        values = [x for f in b.schema for x in (F.col(f.name).isNull(), F.col(f.name).cast(f.dataType))]
        hashes = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in range(4)]
        return tuple(df.agg(F.count(F.lit(1)), *hashes).first())

    return sums(a) == sums(b)


def ingest_csv_extract(
    spark: SparkSession,
    csv_root: str,
    out_root: str,
    tables: Iterable[str],
    expected: dict[str, DataFrame] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Reads ``{csv_root}/{table}`` CSV folders and writes ``{out_root}/{table}`` Parquet tables.

    Returns one row per table: CSV data rows read, rows written and, when an
    ``expected`` table is given, whether the written table equals it as a
    multiset on the expected table's columns. Set ``multi_line`` when quoted
    fields may hold line breaks (each file is then parsed by one task).
    """
    out = []
    for table in tables:
        read_obs, write_obs = Observation(f"read_{table}"), Observation(f"write_{table}")
        raw = _raw_csv(spark, f"{csv_root}/{table}", multi_line).observe(read_obs, F.count(F.lit(1)).alias("n"))
        typed = conform(raw, table).observe(write_obs, F.count(F.lit(1)).alias("n"))
        typed.write.mode("overwrite").parquet(f"{out_root}/{table}")
        matches = None
        if expected is not None and table in expected:
            matches = same_rows(spark.read.parquet(f"{out_root}/{table}"), expected[table])
        out.append((table, read_obs.get["n"], write_obs.get["n"], matches))
    return spark.createDataFrame(out, "table_name string, rows_read bigint, rows_written bigint, matches boolean")


def inferred_types(spark: SparkSession, csv_root: str, tables: Iterable[str]) -> DataFrame:
    """Column types that header-and-inference reading gives each CSV table, next to the declared ones.

    Shows where inference drifts from the declared schema: ZIP codes read
    as integers, timestamps as text, a count column as text after one bad
    value. Inference reads every row once more, so its cost grows with the
    data.
    """
    out = []
    for table in tables:
        df = read_csv_inferred(spark, f"{csv_root}/{table}")
        declared = {f.name: f.dataType.simpleString() for f in SCHEMAS[table].fields}
        rows = df.count()
        for name, dtype in df.dtypes:
            out.append((table, name, dtype, declared.get(name), rows))
    return spark.createDataFrame(
        out, "table_name string, column_name string, inferred_type string, declared_type string, rows bigint"
    )
