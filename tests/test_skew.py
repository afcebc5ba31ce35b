"""A crash that holds most of the rows: pair counts stay exact and the pair rows it emits are
spread over several tasks instead of one."""

from pyspark.sql import functions as F

from crashlens.operators.components import component_labels, spread_to_nodes
from crashlens.plans import analyses as A
from crashlens.plans.questions import hit_and_run_licensed_units

HOT = 3000


def _tables(spark):
    # Made-up pile-up: crash 1 has HOT hit-and-run units and HOT licensed, killed persons;
    # crashes 2..101 have one ordinary unit and person each.
    units = spark.range(HOT).select(
        F.lit(1).cast("long").alias("CRASH_ID"),
        F.lit("Y").alias("VEH_HNR_FL"),
        F.when(F.col("id") % 2 == 0, "ALFA").otherwise("BRAVO").alias("VEH_MAKE_ID"),
    ).unionByName(
        spark.range(2, 102).select(
            F.col("id").alias("CRASH_ID"), F.lit("N").alias("VEH_HNR_FL"), F.lit("CHARLIE").alias("VEH_MAKE_ID")
        )
    )
    persons = spark.range(HOT).select(
        F.lit(1).cast("long").alias("CRASH_ID"),
        F.lit("DRIVER LICENSE").alias("DRVR_LIC_TYPE_ID"),
        F.lit("KILLED").alias("PRSN_INJRY_SEV_ID"),
        F.lit("NOT DEPLOYED").alias("PRSN_AIRBAG_ID"),
    ).unionByName(
        spark.range(2, 102).select(
            F.col("id").alias("CRASH_ID"),
            F.lit("DRIVER LICENSE").alias("DRVR_LIC_TYPE_ID"),
            F.lit("KILLED").alias("PRSN_INJRY_SEV_ID"),
            F.lit("NOT DEPLOYED").alias("PRSN_AIRBAG_ID"),
        )
    )
    return units, persons


def test_hot_crash_pairs_are_counted_exactly(spark):
    units, persons = _tables(spark)
    got = [tuple(r) for r in A.fatal_no_airbag_makes(units, persons).collect()]
    assert got == [("ALFA", HOT * HOT // 2), ("BRAVO", HOT * HOT // 2), ("CHARLIE", 100)]


def test_hot_crash_pair_rows_are_spread(spark):
    units, persons = _tables(spark)
    pairs = A.licensed_hit_and_run(units, persons)
    per_task = pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in per_task) == HOT * HOT
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < HOT * HOT


def test_hot_link_is_split(spark, tmp_path):
    """A made-up vehicle in 100,000 crashes: with low limits, the final plan splits its rows."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    }
    edges = spark.range(100_100).select("id", F.greatest(F.col("id") - 100_000, F.lit(0)).alias("link")).repartition(8)
    before = {key: spark.conf.get(key, None) for key in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        per_link = edges.groupBy("link").agg(F.min("id").alias("link_label"))
        labels = spread_to_nodes(edges, per_link, "id", "link", str(tmp_path / "labels"))
        assert len(labels.collect()) == 100_100
        assert "skew=true" in labels._jdf.queryExecution().executedPlan().toString()
        sizes = component_labels(edges, "id", "link").groupBy("label").count().collect()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert sorted(row["count"] for row in sizes) == [1] * 99 + [100_001]


def test_joins_of_short_keys_use_all_partitions(spark):
    """Adaptive execution must not merge the partitions of such joins."""
    units = spark.createDataFrame([(1, 1, "Y"), (2, 1, "N")], "CRASH_ID long, UNIT_NBR int, VEH_HNR_FL string")
    persons = spark.createDataFrame([(1, 1, "DRIVER LICENSE")] * 2, "CRASH_ID long, UNIT_NBR int, DRVR_LIC_TYPE_ID string")
    found = hit_and_run_licensed_units(units, persons)
    assert [tuple(r) for r in found.collect()] == [(1, 1)]
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
