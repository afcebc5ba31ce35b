"""Reading and writing: columns bound by name, lenient casts, exact text, empty results."""

import os

import pytest

from crashlens.sources.ingest import ingest_csv_extract, inferred_types, same_rows
from crashlens.sources.sinks import read_result, write_result
from crashlens.sources.tables import MissingColumnsError, read_csv_table

# Made-up damages and charges rows: columns reordered, an extra column, a quoted comma,
# outer spaces, an empty text next to a NULL, and a crash ID that does not parse.
DAMAGES_CSV = '''SOURCE,DAMAGED_PROPERTY,CRASH_ID
a,"FENCE, WOODEN",1
b," NONE ",2
c,"",3
d,,4
e,NONE,x5
'''

PERSONS_CSV = '''CRASH_ID,UNIT_NBR,PRSN_NBR,PRSN_GNDR_ID,DEATH_CNT,PRSN_INJRY_SEV_ID,PRSN_AIRBAG_ID,PRSN_ETHNICITY_ID,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,1,1,MALE,NA,KILLED,NA,NA,NA,TX,02134
'''


def _write(tmp_path, name, text):
    folder = tmp_path / name
    folder.mkdir()
    (folder / "part-0.csv").write_text(text)
    return str(folder)


def test_csv_binds_by_name_and_keeps_text(spark, tmp_path):
    df = read_csv_table(spark, _write(tmp_path, "damages", DAMAGES_CSV), "damages")
    assert df.columns == ["CRASH_ID", "DAMAGED_PROPERTY", "SOURCE"]
    rows = sorted((r.SOURCE, r.CRASH_ID, r.DAMAGED_PROPERTY) for r in df.collect())
    assert rows == [
        ("a", 1, "FENCE, WOODEN"), ("b", 2, " NONE "), ("c", 3, ""), ("d", 4, None), ("e", None, "NONE"),
    ]


def test_unparsable_count_becomes_null_and_zip_keeps_zero(spark, tmp_path):
    row = read_csv_table(spark, _write(tmp_path, "persons", PERSONS_CSV), "persons").first()
    assert row.DEATH_CNT is None and row.DRVR_ZIP == "02134" and row.PRSN_AIRBAG_ID == "NA"


def test_missing_required_column_fails(spark, tmp_path):
    path = _write(tmp_path, "charges", "CRASH_ID,UNIT_NBR\n1,1\n")
    with pytest.raises(MissingColumnsError, match="CHARGE"):
        read_csv_table(spark, path, "charges")


def test_ingest_counts_and_matches(spark, tmp_path):
    csv_root = tmp_path / "csv"
    csv_root.mkdir()
    _write(csv_root, "damages", DAMAGES_CSV)
    expected = {"damages": read_csv_table(spark, str(csv_root / "damages"), "damages").drop("SOURCE")}
    out = ingest_csv_extract(spark, str(csv_root), str(tmp_path / "out"), ["damages"], expected).first()
    assert (out.rows_read, out.rows_written, out.matches) == (5, 5, True)
    written = spark.read.parquet(str(tmp_path / "out" / "damages"))
    assert dict(written.dtypes)["CRASH_ID"] == "bigint" and "SOURCE" in written.columns
    types = {r.column_name: r.inferred_type for r in inferred_types(spark, str(csv_root), ["damages"]).collect()}
    assert types["CRASH_ID"] == "string"


def test_empty_result_still_has_a_header(spark, tmp_path):
    df = spark.createDataFrame([], "VEH_MAKE_ID string, count bigint")
    path = str(tmp_path / "empty")
    assert write_result(df, path, "csv", ranked=True) == 0
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(path, parts[0])).read().strip() == "VEH_MAKE_ID,count"
    assert read_result(spark, path, "csv", df.schema).count() == 0


def test_overwrite_replaces_old_files(spark, tmp_path):
    path = str(tmp_path / "res")
    write_result(spark.range(10).repartition(4), path, "parquet")
    write_result(spark.range(3), path, "parquet", ranked=True)
    assert spark.read.parquet(path).count() == 3
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1


def test_same_rows_counts_repeats_and_nulls(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "a string, b string, n int")

    one, two = ("x", None, 1), (None, "x", 1)
    assert same_rows(table(one, two, one), table(one, one, two))
    assert not same_rows(table(one, two, two), table(one, one, two))
    assert not same_rows(table(one), table(two)) and not same_rows(table(one), table(one, one))
