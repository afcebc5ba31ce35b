"""Reading the crash extract: declared types, columns bound by name.

Tables can be stored as Parquet, ORC or CSV. Whatever the format, a table is
conformed to its declared schema by *name*: required columns must be
present, known columns are cast to their declared type (an unparsable value
becomes NULL instead of failing the job), and unknown extra columns pass
through unchanged. CSV is read with every field as text first, because a
partial CSV schema binds by position and would silently read wrong columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schema import REQUIRED, SCHEMAS


#: CSV ``nullValue`` for reading that no real field holds. The parser then
#: returns NULL only for an unquoted empty field, while a quoted empty field
#: (``""``, how Spark writes an empty string) stays an empty string.
UNQUOTED_EMPTY_ONLY = "\u0000"


#: A quote within a quoted field is doubled, a backslash is an ordinary character, and rows end with a line feed.
CSV_DIALECT = {"escape": '"', "lineSep": "\n"}


class MissingColumnsError(ValueError):
    """A table lacks columns that the analyses need."""


def _lenient_cast(col: Column, dtype: T.DataType) -> Column:
    """Cast that yields NULL for a value that does not parse, under any ANSI setting."""
    return col.try_cast(dtype)


def conform(df: DataFrame, table: str, *, require: bool = True) -> DataFrame:
    """Bind ``df``'s columns to the declared schema of ``table`` by name.

    Declared columns that are present are cast to their declared type; extra
    columns are kept as they are, after the declared ones. A missing required
    column raises :class:`MissingColumnsError`; a missing optional one is
    left out.
    """
    schema = SCHEMAS[table]
    present = set(df.columns)
    if require:
        missing = [c for c in REQUIRED[table] if c not in present]
        if missing:
            raise MissingColumnsError(f"table {table!r} lacks required columns {missing}")
    current = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            continue
        col = F.col(field.name)
        if current[field.name] != field.dataType.simpleString():
            col = _lenient_cast(col, field.dataType)
        cols.append(col.alias(field.name))
    declared = {f.name for f in schema.fields}
    cols.extend(F.col(c) for c in df.columns if c not in declared)
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table stored at ``path`` in ``fmt`` and conform it to ``table``."""
    if fmt == "csv":
        return read_csv_table(spark, path, table)
    return conform(spark.read.format(fmt).load(path), table)


def read_csv_table(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV extract with a header, binding columns by header name.

    Every field is read as text (no inference pass over the data); an empty
    field is NULL and quoted text keeps its outer spaces. Sentinels such as
    ``NA`` stay text and ZIP codes keep their leading zeros. Set
    ``multi_line`` when quoted fields may hold line breaks; each file is then
    parsed by one task, so such extracts should come as many files.
    """
    raw = (
        spark.read.options(**CSV_DIALECT).option("header", True)
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", UNQUOTED_EMPTY_ONLY)
        .csv(path)
    )
    return conform(raw, table)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header, inferring each column's type from its values.

    This is the simple loader behaviour: inference costs an extra pass over
    the data, turns an all-digit ZIP column into integers and makes a count
    column text as soon as one sentinel appears. Prefer :func:`read_csv_table`.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


class CrashDataset:
    """The crash tables under one root folder, loaded lazily by name.

    ``CrashDataset(spark, root).units`` reads ``{root}/units.parquet`` (or the
    layout given by ``pattern``) the first time it is used and conforms it to
    the declared schema. Nothing is read until a table is asked for, and
    every table is an ordinary lazy DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        pattern: str = "{root}/{table}.{ext}",
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.pattern = pattern
        self._cache: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        ext = "parquet" if self.fmt == "parquet" else self.fmt
        return self.pattern.format(root=self.root, table=table, ext=ext)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), name, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
