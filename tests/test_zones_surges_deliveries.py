"""Crash zones, surges of new reports and differences of deliveries against SQL and made-up tables."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crashlens import jobs
from crashlens.plans.deliveries import table_differences
from crashlens.plans.zones import CRASH_ZONES_SQL, crash_zones
from crashlens.streaming import surges

from conftest import assert_matches_sql

CASES = {jobs.crash_zones: CRASH_ZONES_SQL, jobs.county_surge_alerts: surges.SURGES_SQL}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), CASES[job], root)


def _report(crash, at, place=(None, None), county=None):
    return {
        "CRASH_ID": crash, "REPORT_VERSION": 1, "RPT_STATUS": "ORIGINAL", "CRASH_TS": at, "LOAD_TS": at,
        "RPT_CNTY_ID": county, "LATITUDE": place[0], "LONGITUDE": place[1],
    }


def test_zones_of_made_up_places(spark, tmp_path):
    """A dense town, a chain along a road, scattered crashes around both, and many crashes at one point."""
    rng, at = random.Random(4), datetime(2022, 1, 1, tzinfo=timezone.utc)
    places = [(30 + rng.gauss(0, 0.01), -97 + rng.gauss(0, 0.01)) for _ in range(400)]
    places += [(30.2 + i * 0.004, -97 + i * 0.003) for i in range(40)]
    places += [(30 + rng.uniform(-0.2, 0.4), -97 + rng.uniform(-0.2, 0.3)) for _ in range(700)]
    places += [(31.0, -97.0)] * 5 + [(31.005, -97.0), (31.02, -97.0)] + [(32.0, -97.0)] * 3
    rng.shuffle(places)
    moment = pa.timestamp("us", tz="UTC")
    table = pa.Table.from_pylist([_report(i, at, place) for i, place in enumerate(places)])
    pq.write_table(table.cast(pa.schema([f.with_type(moment) if pa.types.is_timestamp(f.type) else f.with_type(pa.string())
                                         if pa.types.is_null(f.type) else f for f in table.schema])), tmp_path / "crashes.parquet")
    killed = [{"CRASH_ID": i, "PRSN_INJRY_SEV_ID": "KILLED"} for i in range(0, len(places), 7)]
    pq.write_table(pa.Table.from_pylist(killed * 2), tmp_path / "persons.parquet")
    crashes, persons = (spark.read.parquet(str(tmp_path / f"{t}.parquet")) for t in ("crashes", "persons"))
    zones = crash_zones(crashes, persons, str(tmp_path / "run"))
    assert_matches_sql(zones, CRASH_ZONES_SQL, str(tmp_path))
    assert zones.count() > 5 and zones.agg({"crashes": "max"}).first()[0] > 300
    written = spark.read.parquet(str(tmp_path / "run" / "zones"))
    assert written.count() == written.select("CRASH_ID").distinct().count()


@pytest.mark.parametrize("batches", [1, 4])
def test_surges_do_not_depend_on_batches(spark, tmp_path, batches):
    """Made-up reports of two counties: a quiet start, a busy hour each, repeats, and one busy hour at the very end."""
    rng, start = random.Random(9), datetime(2022, 1, 1, tzinfo=timezone.utc)
    times = [(start + timedelta(minutes=rng.randrange(60 * 24 * 50)), rng.choice(["A", "B", None])) for _ in range(300)]
    times += [(start + timedelta(days=day, minutes=m), county) for day, county in ((20, "A"), (33, "B"), (51, "A")) for m in range(0, 50, 8)]
    rows = [_report(i, at, county=county) for i, (at, county) in enumerate(sorted(times, key=lambda t: t[0]))]
    rows = [row for row in rows for _ in range(1 + (row["CRASH_ID"] % 9 == 0))]
    schema = "CRASH_ID long, REPORT_VERSION int, RPT_STATUS string, CRASH_TS timestamp, LOAD_TS timestamp, RPT_CNTY_ID string"
    values = [tuple(row[c.split()[0]] for c in schema.split(", ")) for row in rows]
    feed, clock, out, progress = (str(tmp_path / name) for name in ("feed", "clock", "out", "progress"))
    surges.write_clock(spark, clock, start)
    for i in range(batches):
        part = values[len(values) * i // batches:len(values) * (i + 1) // batches]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(feed)
        surges.run_surge_alerts(spark, feed, clock, out, progress).awaitTermination()
    before_end = surges.read_surges(spark, out).count()
    surges.write_clock(spark, clock, start + timedelta(days=60))
    surges.run_surge_alerts(spark, feed, clock, out, progress).awaitTermination()
    (tmp_path / "sql").mkdir()
    reports = spark.read.parquet(feed).toPandas().assign(LOAD_TS=lambda d: d.LOAD_TS.dt.tz_localize("UTC"))
    reports.to_parquet(tmp_path / "sql" / "crashes.parquet", coerce_timestamps="us")
    found = surges.read_surges(spark, out)
    assert_matches_sql(found, surges.SURGES_SQL, str(tmp_path / "sql"))
    assert found.count() == before_end + 1 >= 3


def test_table_differences(spark):
    """Made-up rows: equal ones, repeats, NULLs, texts that differ in case only, and a column that one delivery lacks."""
    old = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "a", 1), (3, None, 1), (4, "x", 4)], "k long, t string, n int")
    new = spark.createDataFrame([(1, "a", None), (2, "A", None), (3, None, 1), (5, "x", 4)], "k long, t string, n int")
    got = {r.k: (r.change, r.changed_columns) for r in table_differences(old, new, ["k"]).collect()}
    assert got == {2: ("changed", ["n", "t"]), 4: ("removed", None), 5: ("added", None)}
    swapped = {r.k: (r.change, r.changed_columns) for r in table_differences(new, old, ["k"]).collect()}
    assert swapped == {2: ("changed", ["n", "t"]), 4: ("added", None), 5: ("removed", None)}
    narrower = table_differences(old.drop("n"), new, ["k"]).where("change = 'changed'")
    assert {r.k: r.changed_columns for r in narrower.collect()} == {2: ["t"], 3: ["n"]}
