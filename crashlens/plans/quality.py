"""Data-quality jobs over the extract: dictionary checks, de-duplication, quarantine.

Each job is a single pass of Spark aggregations. Repeated rows are found by
grouping on every column (NULL equal to NULL), which Spark combines map-side,
so a row copied millions of times is reduced before any shuffle. Row counts
of the written tables come from ``DataFrame.observe`` metrics gathered while
the write runs, so no table is computed twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.operators.pairs import repeat_rows, spread
from crashlens.plans.breakdowns import PERSON_KEY, UNIT_KEY

#: Data-dictionary field of columns whose name differs from their field.
SHARED_FIELDS = {
    "CONTRIB_FACTR_1_ID": "CONTRIB_FACTR_ID",
    "CONTRIB_FACTR_2_ID": "CONTRIB_FACTR_ID",
    "VEH_DMAG_SCL_1_ID": "VEH_DMAG_SCL_ID",
    "VEH_DMAG_SCL_2_ID": "VEH_DMAG_SCL_ID",
    "VEH_DMAG_AREA_1_ID": "VEH_DMAG_AREA_ID",
    "VEH_DMAG_AREA_2_ID": "VEH_DMAG_AREA_ID",
    "VEH_LIC_STATE_ID": "STATE_ID",
    "DRVR_LIC_STATE_ID": "STATE_ID",
}

#: Tables whose coded columns are checked against the dictionary.
CODED_TABLES = ("units", "persons", "crashes", "endorsements", "restrictions")


def coded_columns(df: DataFrame, fields: set[str]) -> dict[str, str]:
    """Columns of ``df`` that hold a dictionary field, mapped to that field."""
    out = {}
    for col in df.columns:
        field = col if col in fields else SHARED_FIELDS.get(col)
        if field in fields:
            out[col] = field
    return out


def code_book_violations(tables: dict[str, DataFrame], code_book: DataFrame) -> DataFrame:
    """Values of coded columns that the dictionary does not allow, with their row counts.

    The dictionary's field names (a few dozen) decide which columns are
    checked. Each table's coded columns are unpivoted into
    (table, column, field, value) cells; the cells of all tables are counted
    per distinct value in one aggregation (combined map-side, one shuffle),
    so the anti-join against the dictionary sees one row per distinct value,
    not per data row.
    """
    fields = {r.FIELD_NAME for r in code_book.select("FIELD_NAME").distinct().collect()}
    allowed = code_book.select("FIELD_NAME", "CODE_VALUE").distinct()
    parts = []
    for name, df in tables.items():
        cols = coded_columns(df, fields)
        if not cols:
            continue
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(f).alias("FIELD_NAME"),
                               F.col(c).cast("string").alias("value")) for c, f in cols.items()])
        ).alias("cell")
        cells = df.select(pairs).select(F.lit(name).alias("table_name"), "cell.*").where(F.col("value").isNotNull())
        parts.append(cells)
    if not parts:
        spark = code_book.sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, value string, rows bigint")
    all_cells = parts[0]
    for part in parts[1:]:
        all_cells = all_cells.unionByName(part)
    counted = all_cells.groupBy("table_name", "column_name", "FIELD_NAME", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    invalid = counted.join(
        allowed, (counted.FIELD_NAME == allowed.FIELD_NAME) & (counted.value == allowed.CODE_VALUE), "left_anti"
    )
    return invalid.select("table_name", "column_name", "value", "rows")


def _code_book_branch(table: str, col: str, field: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, COUNT(*) AS rows FROM {table} "
        f"WHERE {col} IS NOT NULL AND EXISTS (SELECT 1 FROM code_book b WHERE b.FIELD_NAME = '{field}') "
        f"AND NOT EXISTS (SELECT 1 FROM code_book b WHERE b.FIELD_NAME = '{field}' AND b.CODE_VALUE = {table}.{col}) "
        f"GROUP BY {col}"
    )


CODE_BOOK_VALIDATION_SQL = "\nUNION ALL\n".join(
    _code_book_branch(t, f.name, SHARED_FIELDS.get(f.name, f.name))
    for t in CODED_TABLES
    for f in S.SCHEMAS[t].fields
    if f.dataType.simpleString() == "string"
)


def dedup_write(tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Writes each table without its exact repeated rows to ``{root}/{name}``; reports the copies removed."""
    rows = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        if copies.isEmpty():
            df.write.mode("overwrite").format(fmt).save(f"{root}/{name}")
            rows.append((name, 0, 0, 0))
            continue
        # Counted in the writing tasks, of which a repeated one counts once.
        counts = Observation(f"copies_{name}")
        copies.observe(counts, F.sum("_copies").alias("n_in"), F.count(F.lit(1)).alias("n_out")).drop("_copies").write.mode(
            "overwrite"
        ).format(fmt).save(f"{root}/{name}")
        n_in, n_out = counts.get["n_in"], counts.get["n_out"]
        rows.append((name, n_in, n_out, n_in - n_out))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint, repeats bigint")


DEDUP_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_in, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_out, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats"
    for t in S.ALL_CRASH_TABLES
)

#: Row keys of the tables that the quarantine splits.
ROW_KEYS = {"units": ("CRASH_ID", "UNIT_NBR"), "persons": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")}

#: Hash buckets of repeated keys. Their list goes to every task, so this bounds its length for tables of any size.
KEY_BUCKETS = 1 << 20


def _bad_counts() -> F.Column:
    counts = [F.col(c) for c in S.COUNT_COLUMNS]
    negative = F.lit(False)
    for c in counts:
        negative = negative | F.coalesce(c < 0, F.lit(False))
    incap, nonincap, poss, total = counts[0], counts[1], counts[2], counts[3]
    all_present = incap.isNotNull() & nonincap.isNotNull() & poss.isNotNull() & total.isNotNull()
    mismatch = all_present & (total.cast("long") != incap.cast("long") + nonincap.cast("long") + poss.cast("long"))
    return negative | mismatch


def classify_rows(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Every row of ``df`` with its outcome: null_key, repeat, bad_count or clean.

    The first of several equal rows keeps its own outcome and the others become
    ``repeat``, unless the key is NULL. The result carries a ``copies`` column: how
    many input rows it stands for.

    Equal rows have equal keys, so keys are counted first. Only rows whose key may
    occur more than once are shuffled and compared in full; the others stay in their tasks.
    """
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    bucket = F.when(~null_key, F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS)))
    keyed = df.where(~null_key)
    repeated = keyed.groupBy(*key).count().where("count > 1").select(bucket.alias("_bucket")).distinct()
    in_repeated = bucket == F.col("_bucket")
    single = df.join(F.broadcast(repeated), in_repeated, "left_anti")
    grouped = keyed.join(F.broadcast(repeated), in_repeated, "left_semi").groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    one = F.lit(1).cast("long")
    # Equal rows give one row for the first of them and, if there are others, one for all of those.
    split = grouped.select(*df.columns, F.posexplode(F.array(one, F.col("_copies") - 1)).alias("_later", "copies")).where("copies > 0")
    outcome = (
        F.when(null_key, "null_key").when(F.col("_later") == 1, "repeat").when(_bad_counts(), "bad_count").otherwise("clean")
    )
    rows = single.select("*", F.lit(0).alias("_later"), one.alias("copies")).unionByName(split)
    return rows.select(*df.columns, outcome.alias("outcome"), "copies")


def quarantine(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Writes clean rows to ``{root}/clean/{name}`` and the others, with their reason, to
    ``{root}/quarantine/{name}``; returns the rows per table and outcome.

    Equal rows are searched for once per table: the result, rows with their
    outcome and number of copies, is written to ``{root}/classified/{name}``,
    and both tables are expanded from that copy with plain scans.
    """
    results = []
    for name, df in tables.items():
        spark = df.sparkSession
        classify_rows(df, ROW_KEYS[name]).write.mode("overwrite").parquet(f"{root}/classified/{name}")
        expanded = repeat_rows(spark.read.parquet(f"{root}/classified/{name}"), "copies")
        expanded.where(F.col("outcome") == "clean").drop("outcome").write.mode("overwrite").parquet(
            f"{root}/clean/{name}"
        )
        expanded.where(F.col("outcome") != "clean").withColumnRenamed("outcome", "reason").write.mode(
            "overwrite"
        ).parquet(f"{root}/quarantine/{name}")
        clean = spark.read.parquet(f"{root}/clean/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit("clean").alias("outcome"), "rows"
        )
        held = spark.read.parquet(f"{root}/quarantine/{name}").groupBy("reason").agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("table_name"), F.col("reason").alias("outcome"), "rows")
        results.append(clean.where(F.col("rows") > 0).unionByName(held))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def _quarantine_sql(table: str, key: tuple[str, ...]) -> str:
    cols = [f.name for f in S.SCHEMAS[table].fields]
    partition = ", ".join(cols)
    null_key = " OR ".join(f"{k} IS NULL" for k in key)
    neg = " OR ".join(f"coalesce({c} < 0, false)" for c in S.COUNT_COLUMNS)
    mismatch = ("(INCAP_INJRY_CNT IS NOT NULL AND NONINCAP_INJRY_CNT IS NOT NULL AND POSS_INJRY_CNT IS NOT NULL "
                "AND TOT_INJRY_CNT IS NOT NULL AND TOT_INJRY_CNT <> INCAP_INJRY_CNT + NONINCAP_INJRY_CNT + POSS_INJRY_CNT)")
    return (
        f"SELECT '{table}' AS table_name, outcome, COUNT(*) AS rows FROM ("
        f"SELECT CASE WHEN {null_key} THEN 'null_key' "
        f"WHEN ROW_NUMBER() OVER (PARTITION BY {partition}) > 1 THEN 'repeat' "
        f"WHEN {neg} OR {mismatch} THEN 'bad_count' ELSE 'clean' END AS outcome FROM {table}) GROUP BY outcome"
    )


QUARANTINE_COUNTS_SQL = "\nUNION ALL\n".join(_quarantine_sql(t, k) for t, k in ROW_KEYS.items())


#: What the consistency checks need of each table: its key and the columns compared.
CHECKED_COLUMNS = {
    "crashes": ("CRASH_ID",),
    "units": (*UNIT_KEY, "DEATH_CNT"),
    "persons": (*PERSON_KEY, "PRSN_INJRY_SEV_ID", "DEATH_CNT"),
    "charges": PERSON_KEY,
    "damages": ("CRASH_ID",),
    "endorsements": UNIT_KEY,
    "restrictions": UNIT_KEY,
}

#: Checks that each row has a parent: the table, its parent and their common key.
PARENTS = {
    "units_without_crash": ("units", "crashes", ("CRASH_ID",)),
    "damages_without_crash": ("damages", "crashes", ("CRASH_ID",)),
    "persons_without_unit": ("persons", "units", UNIT_KEY),
    "endorsements_without_unit": ("endorsements", "units", UNIT_KEY),
    "restrictions_without_unit": ("restrictions", "units", UNIT_KEY),
    "charges_without_person": ("charges", "persons", PERSON_KEY),
}


def table_consistency(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Checks that the tables agree with each other; returns the rows checked and failed per check.

    Rows need a parent in the table above them, and death counts must agree with the persons killed. Exact repeated rows
    count once: each table's distinct rows are stored with the few columns needed in ``{root}/rows/{name}``, and all checks
    read those. The keys of failing rows are written to ``{root}/findings``.
    """
    rows = {}
    for name, columns in CHECKED_COLUMNS.items():
        tables[name].distinct().select(*columns).write.mode("overwrite").parquet(f"{root}/rows/{name}")
        rows[name] = tables[name].sparkSession.read.schema(tables[name].select(*columns).schema).parquet(f"{root}/rows/{name}")

    failed = {
        check: spread(rows[table], *key).join(spread(rows[parent].select(*key), *key), list(key), "left_anti")
        for check, (table, parent, key) in PARENTS.items()
    }
    killed = F.col("PRSN_INJRY_SEV_ID") == S.KILLED
    failed["persons_death_mismatch"] = rows["persons"].where(killed != (F.col("DEATH_CNT") > 0))
    deaths = rows["persons"].where(killed).select(*PERSON_KEY).distinct().groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_killed"))
    failed["units_deaths_too_low"] = spread(rows["units"], *UNIT_KEY).join(deaths, list(UNIT_KEY)).where("DEATH_CNT < _killed")

    findings = reduce(DataFrame.unionByName, (
        df.select(F.lit(check).alias("check_name"),
                  *(F.col(k) if k in df.columns else F.lit(None).cast("int").alias(k) for k in PERSON_KEY))
        for check, df in failed.items()
    ))
    findings.write.mode("overwrite").parquet(f"{root}/findings")
    written = findings.sparkSession.read.schema(findings.schema).parquet(f"{root}/findings")
    checked = reduce(DataFrame.unionByName, (
        rows[check.split("_")[0]].agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit(check).alias("check_name"), "rows_checked")
        for check in failed
    ))
    counts = written.groupBy("check_name").agg(F.count(F.lit(1)).alias("rows_failed"))
    return checked.join(counts, "check_name", "left").select(
        "check_name", "rows_checked", F.coalesce("rows_failed", F.lit(0)).cast("long").alias("rows_failed")
    )


def _parent_sql(check: str, table: str, parent: str, key: tuple[str, ...]) -> str:
    same = " AND ".join(f"p.{k} = t.{k}" for k in key)
    return (
        f"SELECT '{check}' AS check_name, COUNT(*) AS rows_checked, "
        f"COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {same})) AS rows_failed "
        f"FROM (SELECT DISTINCT * FROM {table}) t"
    )


TABLE_CONSISTENCY_SQL = "\nUNION ALL\n".join(_parent_sql(check, *rule) for check, rule in PARENTS.items()) + """
UNION ALL
SELECT 'persons_death_mismatch', COUNT(*), COUNT(*) FILTER (WHERE (PRSN_INJRY_SEV_ID = 'KILLED') <> (DEATH_CNT > 0))
FROM (SELECT DISTINCT * FROM persons)
UNION ALL
SELECT 'units_deaths_too_low', COUNT(*), COUNT(*) FILTER (WHERE DEATH_CNT < killed)
FROM (SELECT DISTINCT * FROM units) LEFT JOIN (
  SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS killed
  FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY ALL
) USING (CRASH_ID, UNIT_NBR)
"""
