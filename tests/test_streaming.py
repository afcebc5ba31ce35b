"""Streaming jobs fed in several batches with a restart between each: the end state
equals the batch answer, and no output row is lost or doubled."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import analyses as A
from crashlens.plans import questions as Q
from crashlens.plans import versions as V
from crashlens.sources.tables import CrashDataset
from crashlens.streaming import feeds

from conftest import assert_matches_sql, duck, rows_of

DAILY_SQL = feeds.DAILY_COUNTS_SQL


def _chunks(df, n, order=None):
    """Splits ``df`` into ``n`` parts, in ``order`` if given (the feed's arrival order)."""
    if order:
        w = Window.orderBy(order, *[c for c in df.columns if c != order])
        tagged = df.withColumn("_part", F.ntile(n).over(w))
    else:
        tagged = df.withColumn("_part", (F.abs(F.hash(*df.columns)) % n) + 1)
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(1, n + 1)]


def _feed_in_batches(chunks, feed, start):
    """Adds one file per chunk to ``feed`` and runs the job after each, from the same checkpoint."""
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(feed)
        for query in start():
            query.awaitTermination()


def _queries(q):
    return q if isinstance(q, tuple) else (q,)


@pytest.fixture(scope="module")
def data(spark, sf0001):
    return CrashDataset(spark, sf0001)


def test_two_wheelers_stream(spark, data, sf0001, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _feed_in_batches(_chunks(data.units, 3), feed, lambda: _queries(feeds.run_two_wheelers(spark, feed, out, ck)))
    got = Counter(rows_of(feeds.read_rows(spark, out, "units")))
    assert got == Counter(duck(sf0001).execute(A.TWO_WHEELERS_SQL).fetchall())


def test_color_counts_stream(spark, data, sf0001, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _feed_in_batches(_chunks(data.units, 3), feed, lambda: _queries(feeds.run_color_counts(spark, feed, out, ck)))
    got = Counter(rows_of(feeds.read_snapshot(spark, out, feeds.COLOR_COUNTS)))
    exp = duck(sf0001).execute("SELECT VEH_COLOR_ID, COUNT(*) FROM units GROUP BY 1").fetchall()
    assert got == Counter(exp)


def test_crash_upsert_stream(spark, data, sf0001, tmp_path):
    feed, table, ck = str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "ck")
    chunks = _chunks(data.crashes, 4, order="LOAD_TS")
    _feed_in_batches(chunks, feed, lambda: _queries(feeds.run_crash_upsert(spark, feed, table, ck)))
    assert_matches_sql(feeds.read_current_crashes(spark, table), V.CURRENT_CRASHES_SQL, sf0001)


def test_crash_upsert_ignores_lower_versions(spark, tmp_path):
    # Made-up report versions: crash 1 is voided by version 2, then a late version 1 arrives.
    cols = "CRASH_ID bigint, REPORT_VERSION int, RPT_STATUS string"
    schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in V.S.CRASHES.fields
    )
    base = spark.createDataFrame([], schema)

    def rows(values):
        df = spark.createDataFrame(values, cols)
        return base.unionByName(df, allowMissingColumns=True).withColumn(
            "CRASH_TS", F.lit("2022-01-01 00:00:00").cast("timestamp")
        ).withColumn("LOAD_TS", F.lit("2022-01-02 00:00:00").cast("timestamp"))

    feed, table, ck = str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "ck")
    batches = [rows([(1, 1, "ORIGINAL"), (2, 1, "ORIGINAL")]), rows([(1, 2, "VOIDED"), (2, 2, "AMENDED")]),
               rows([(1, 1, "ORIGINAL"), (2, 1, "ORIGINAL"), (2, 2, "AMENDED")])]
    _feed_in_batches(batches, feed, lambda: _queries(feeds.run_crash_upsert(spark, feed, table, ck)))
    got = [(r.CRASH_ID, r.REPORT_VERSION, r.RPT_STATUS) for r in feeds.read_current_crashes(spark, table).collect()]
    assert got == [(2, 2, "AMENDED")]


def test_daily_counts_stream(spark, data, sf0001, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    chunks = _chunks(data.crashes, 4, order="LOAD_TS")
    _feed_in_batches(chunks, feed, lambda: feeds.run_daily_counts(spark, feed, out, ck))
    expected = {r[0]: (r[1], r[2]) for r in duck(sf0001).execute(DAILY_SQL).fetchall()}
    current = {r.crash_day: (r.crashes, r.late) for r in feeds.read_snapshot(spark, f"{out}/current", feeds.DAILY_COUNTS).collect()}
    assert current == expected
    final = rows_of(spark.read.parquet(f"{out}/final"))
    days = [d for d, _ in final]
    assert len(days) == len(set(days)) and days
    assert all(expected[d][0] == n for d, n in final)


def test_speeding_makes_stream(spark, data, sf0001, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _feed_in_batches(
        _chunks(data.charges, 3), feed,
        lambda: _queries(feeds.run_speeding_makes(spark, feed, data.persons, data.units, out, ck)),
    )
    got = feeds.read_snapshot(spark, out, feeds.SPEEDING_MAKES).orderBy(F.desc("count"), "VEH_MAKE_ID")
    assert rows_of(got) == duck(sf0001).execute(A.SPEEDING_MAKES_SQL).fetchall()


def test_licensed_hit_and_run_stream(spark, data, sf0001, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    units = data.units
    # Feed every unit row twice, in different batches: repeats must emit nothing more.
    _feed_in_batches(
        _chunks(units, 2) + _chunks(units, 2), feed,
        lambda: _queries(feeds.run_licensed_hit_and_run(spark, feed, data.persons, out, ck)),
    )
    got = Counter(rows_of(spark.read.parquet(out)))
    assert got == Counter(duck(sf0001).execute(Q.HIT_AND_RUN_LICENSED_UNITS_SQL).fetchall())


STREAMS = {
    jobs.stream_two_wheelers: A.TWO_WHEELERS_SQL,
    jobs.stream_vehicle_color_counts: feeds.COLOR_COUNTS_SQL,
    jobs.stream_crash_upsert: V.CURRENT_CRASHES_SQL,
    jobs.stream_daily_crash_counts: feeds.DAILY_COUNTS_SQL,
    jobs.stream_speeding_makes: A.SPEEDING_MAKES_SQL,
    jobs.stream_licensed_hit_and_run: Q.HIT_AND_RUN_LICENSED_UNITS_SQL,
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_tables_of_part_files_are_feeds(spark, sf0001, tmp_path, job):
    for table in ("units", "persons", "charges", "crashes"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert_matches_sql(job(spark, str(tmp_path)), STREAMS[job], sf0001)


def test_streams_continue_existing_tables(spark, data, sf0001, tmp_path):
    """A stream takes over a merged crash table, then a new checkpoint takes over from the stream."""
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")
    chunks = _chunks(data.crashes, 4, order="LOAD_TS")
    V.create_crash_table(spark, table, chunks[0])
    V.merge_crash_versions(spark, table, chunks[1])
    _feed_in_batches(chunks[2:3], feed, lambda: _queries(feeds.run_crash_upsert(spark, feed, table, str(tmp_path / "a"))))
    _feed_in_batches(chunks[3:], feed, lambda: _queries(feeds.run_crash_upsert(spark, feed, table, str(tmp_path / "b"))))
    assert_matches_sql(feeds.read_current_crashes(spark, table), V.CURRENT_CRASHES_SQL, sf0001)
    V.compact_crash_table(spark, table, table + "-compact")
    assert_matches_sql(feeds.read_current_crashes(spark, table + "-compact"), V.CURRENT_CRASHES_SQL, sf0001)


def test_new_checkpoint_replaces_old_counts(spark, data, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for number, chunk in enumerate(_chunks(data.units, 2)):
        _feed_in_batches([chunk], feed, lambda: _queries(feeds.run_color_counts(spark, feed, out, str(tmp_path / f"ck{number}"))))
    assert feeds.read_snapshot(spark, out, feeds.COLOR_COUNTS).agg(F.sum("count")).first()[0] == data.units.count()
