"""Writing results: one folder per result, replaced on every write.

Results that grow with the input (row lists such as the male fatalities or
the insured damage pairs) are written by all tasks in parallel. Ranked
results are small by construction (a top list, one row per state) and are
written as a single file in rank order: they are coalesced, not
repartitioned, to one partition, which keeps the order that the sort
produced. The number of rows written is gathered with ``observe`` during
the write itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.tables import CSV_DIALECT, UNQUOTED_EMPTY_ONLY

FORMATS = ("csv", "json", "parquet", "orc")


def writer_options(fmt: str) -> dict[str, str]:
    """Options that make a format round-trip exactly: header, outer spaces, line breaks, microseconds."""
    if fmt == "csv":
        return {
            **CSV_DIALECT,
            "header": "true",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        }
    if fmt == "json":
        return {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return {}


def write_result(
    df: DataFrame, path: str, fmt: str = "csv", ranked: bool = False, order: list[Column] | None = None
) -> int:
    """Replaces the content of ``path`` with ``df`` in ``fmt``; returns the rows written.

    With ``ranked`` the rows go to one file: sorted by ``order`` inside that
    single partition when it is given, else in their current order. Ranked
    results are small (top lists, one row per state), so one task holds them.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    seen = Observation("written")
    out = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if ranked:
        out = out.coalesce(1)
        if order:
            out = out.sortWithinPartitions(*order)
    out.write.mode("overwrite").format(fmt).options(**writer_options(fmt)).save(path)
    return int(seen.get.get("rows", 0))


def read_result(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Reads a written result back with its column names and types.

    CSV is read as text with its header and cast by column name, so an
    extra or reordered column cannot shift values; text keeps outer spaces
    and leading zeros. Quoted texts may hold line breaks, so each file is read by one task; results are
    written by many.
    """
    if fmt == "csv":
        raw = (
            spark.read.options(**CSV_DIALECT).option("header", "true")
            .option("multiLine", "true")
            .option("inferSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", UNQUOTED_EMPTY_ONLY)
            .csv(path)
        )
        return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    if fmt == "json":
        return spark.read.schema(schema).options(**writer_options(fmt)).json(path)
    return spark.read.format(fmt).load(path).select(*schema.fieldNames())


def roundtrip(
    results: dict[str, tuple[DataFrame, list[Column] | None]], root: str, formats: tuple[str, ...] = FORMATS
) -> DataFrame:
    """Writes each result in each format twice, reads it back and compares.

    ``results`` maps a name to a result and its rank order (``None`` for an
    unranked result). A result
    is ``same`` when the rows read back equal the written rows as a multiset
    with exact values and, for a ranked result, in the same order from one
    file. Returns one row per result and format.
    """
    out = []
    for name, (df, order) in results.items():
        spark = df.sparkSession
        ranked = order is not None
        for fmt in formats:
            path = f"{root}/{fmt}/{name}"
            write_result(df, path, fmt, ranked, order)
            written = write_result(df, path, fmt, ranked, order)
            back = read_result(spark, path, fmt, df.schema)
            rows_read = back.count()
            if ranked:
                files = [f for f in spark.read.format(fmt).load(path).inputFiles()]
                pos = F.monotonically_increasing_id()
                left = df.coalesce(1).sortWithinPartitions(*order).withColumn("_pos", F.row_number().over(_ordered()))
                right = back.withColumn("_mono", pos).withColumn("_pos", F.row_number().over(_ordered("_mono")))
                right = right.drop("_mono")
                same = len(files) == 1 and _same_rows(left, right)
            else:
                same = _same_rows(df, back)
            out.append((name, fmt, written, rows_read, same))
    spark = next(iter(results.values()))[0].sparkSession
    return spark.createDataFrame(
        out, "analysis string, format string, rows_written bigint, rows_read bigint, same boolean"
    )


def _ordered(col: str | None = None):
    from pyspark.sql import Window

    return Window.orderBy(F.col(col) if col else F.monotonically_increasing_id())


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
