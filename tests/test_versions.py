"""The mergeable crash table: highest version wins, voids hide a crash, merges are idempotent."""

from pyspark.sql import functions as F

from crashlens.plans.versions import (
    create_crash_table,
    merge_crash_versions,
    read_crash_state,
    visible_crashes,
)
from crashlens.schema import CRASHES


def _feed(spark, rows):
    # Made-up report versions: (crash, version, status, county).
    df = spark.createDataFrame(rows, "CRASH_ID bigint, REPORT_VERSION int, RPT_STATUS string, RPT_CNTY_ID string")
    full = spark.createDataFrame([], CRASHES).unionByName(df, allowMissingColumns=True)
    return full.withColumn("CRASH_TS", F.lit("2022-01-01 00:00:00").cast("timestamp")).withColumn(
        "LOAD_TS", F.lit("2022-02-01 00:00:00").cast("timestamp")
    )


def _visible(spark, table):
    rows = visible_crashes(read_crash_state(spark, table)).collect()
    return sorted((r.CRASH_ID, r.REPORT_VERSION, r.RPT_STATUS, r.RPT_CNTY_ID) for r in rows)


def test_merge_rules(spark, tmp_path):
    table = str(tmp_path / "crashes")
    create_crash_table(spark, table, _feed(spark, [
        (1, 1, "ORIGINAL", "A"), (2, 1, "ORIGINAL", "B"), (2, 2, "VOIDED", "B"), (3, 2, "AMENDED", "C"),
    ]))
    assert _visible(spark, table) == [(1, 1, "ORIGINAL", "A"), (3, 2, "AMENDED", "C")]
    batch = _feed(spark, [
        (1, 2, "AMENDED", "AA"), (1, 2, "AMENDED", "AA"),  # a repeated new version applies once
        (2, 1, "ORIGINAL", "B"),                          # a late lower version cannot revive a void
        (3, 1, "ORIGINAL", "OLD"),                        # nor replace a higher version
        (4, 1, "ORIGINAL", "D"),                          # a new crash is inserted
    ])
    first = sorted(tuple(r) for r in merge_crash_versions(spark, table, batch)
                   .select("CRASH_ID", "REPORT_VERSION", "RPT_STATUS", "RPT_CNTY_ID").collect())
    expected = [(1, 2, "AMENDED", "AA"), (3, 2, "AMENDED", "C"), (4, 1, "ORIGINAL", "D")]
    assert first == expected
    stored = spark.read.parquet(table).count()
    merge_crash_versions(spark, table, batch)
    assert spark.read.parquet(table).count() == stored
    assert _visible(spark, table) == expected
    voided = read_crash_state(spark, table).where(F.col("CRASH_ID") == 2).first()
    assert (voided.REPORT_VERSION, voided.RPT_STATUS) == (2, "VOIDED")
