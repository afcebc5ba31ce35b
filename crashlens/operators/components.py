"""Connected components of a bipartite graph, by iterated min-label propagation.

Crashes and vehicles (by VIN) form a bipartite graph; two crashes are linked
when a VIN appears in both, and links chain. Each round is two aggregations
over the edge table: every VIN takes the smallest label among its crashes,
then every crash the smallest label among its VINs. A pointer-jumping step
(a crash adopts its label's own label) shortens long chains, so the number
of rounds grows with the logarithm of the component diameter rather than the
diameter itself. Labels only decrease, and at the fixed point each crash
holds the smallest crash ID of its component.

The edge table is kept in memory and on disk (its lineage is one scan) and
the labels are checkpointed every round to the shared checkpoint folder:
lineage stays one round long, and a lost executor costs at most the
current round. The rows of a hot VIN (one vehicle in a large share of
crashes) are combined map-side when labels are chosen. The chosen labels are
stored before they go back to the crashes, so adaptive execution sees two
separate inputs of that join and can split the hot VIN over several tasks.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crashlens.session import ensure_checkpoint_dir, run_folder


def spread_to_nodes(edges: DataFrame, per_link: DataFrame, node: str, link: str, path: str) -> DataFrame:
    """``(node, label)``: the smallest ``link_label`` of each node's links; ``per_link`` is stored at ``path`` first."""
    per_link.write.parquet(path)
    stored = edges.sparkSession.read.schema(per_link.schema).parquet(path)
    return edges.join(stored, link).groupBy(node).agg(F.min("link_label").alias("label"))


def component_labels(edges: DataFrame, node: str, link: str) -> DataFrame:
    """``(node, label)`` for every node of ``edges``; label = smallest node of its component.

    ``edges`` holds ``(node, link)`` pairs; nodes sharing a link are
    connected. ``node`` must be an integer. Rounds go on until no label changes.

    Labels never increase, so a round changed nothing exactly when the sum of
    all labels stayed the same; that sum is observed while the round's labels
    are checkpointed, with no extra pass over the data.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select(node, link).where(F.col(node).isNotNull() & F.col(link).isNotNull()).distinct()
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    folder, rounds = run_folder(spark, "component_labels"), count()
    labels = None
    previous = None
    try:
        while True:
            if labels is None:
                # First round: each link's smallest node, spread to the link's nodes.
                per_link = edges.groupBy(link).agg(F.min(node).alias("link_label"))
            else:
                per_link = edges.join(labels, node).groupBy(link).agg(F.min("label").alias("link_label"))
            spread = spread_to_nodes(edges, per_link, node, link, f"{folder}/round={next(rounds)}")
            hop = spread.select(F.col(node).alias("_via"), F.col("label").alias("_hop"))
            jumped = spread.join(hop, spread["label"] == hop["_via"], "left").select(
                node, F.least("label", F.coalesce("_hop", "label")).alias("label")
            )
            total = Observation(f"label_sum_{uuid.uuid4().hex}")
            labels = jumped.observe(total, F.sum(F.col("label").cast("decimal(38,0)")).alias("s")).checkpoint(
                eager=True
            )
            current = total.get["s"]
            if current == previous:
                return labels
            previous = current
    finally:
        edges.unpersist()


def smallest_linked(links: DataFrame, folder: str) -> DataFrame:
    """``(node, label)`` of every node of the pairs ``(node, other_node)``; label = smallest node that links lead to.

    For graphs with many links per node. Each round, every node joins its smallest neighbour, the trees that this makes become
    single nodes, and only links between different trees go on, each once. So links get much fewer from round to round.
    Each step is stored in ``folder``, which this run must have for itself.
    """
    numbers = count()

    def stored(df: DataFrame) -> DataFrame:
        path = f"{folder}/step={next(numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def hop(labels: DataFrame, name: str) -> DataFrame:
        return labels.select(F.col("node").alias(name), F.col("label").alias(f"{name}_label"))

    rounds = []
    while not rounds or not links.isEmpty():
        both = links.select("node", "other_node").unionAll(links.select("other_node", "node"))
        labels = stored(both.groupBy("node").agg(F.min(F.least("node", "other_node")).alias("label")))
        moved = True
        while moved:
            step = stored(labels.join(hop(labels, "via"), F.col("label") == F.col("via")).select(
                "node", F.col("via_label").alias("label"), (F.col("via_label") < F.col("label")).alias("moved")
            ))
            labels, moved = step.select("node", "label"), not step.where("moved").isEmpty()
        rounds.append(labels)
        ends = links.join(hop(labels, "node"), "node").join(hop(labels, "other_node"), "other_node").where("node_label != other_node_label")
        links = stored(ends.select(
            F.least("node_label", "other_node_label").alias("node"), F.greatest("node_label", "other_node_label").alias("other_node")
        ).distinct())
    labels = rounds.pop()
    while rounds:
        labels = rounds.pop().join(hop(labels, "via"), F.col("label") == F.col("via"), "left").select(
            "node", F.coalesce("via_label", "label").alias("label")
        )
    return labels


def vin_linked_crash_groups(units: DataFrame) -> DataFrame:
    """Every crash with a non-NULL VIN, its group (smallest crash ID) and the group's size.

    Few vehicles appear in more than one crash, and only those link crashes, so only they go through the
    rounds. All other crashes are groups of one.
    """
    seen = units.where(F.col("VIN").isNotNull()).select("CRASH_ID", "VIN").distinct()
    repeated = seen.groupBy("VIN").agg(F.count(F.lit(1)).alias("crashes")).where("crashes > 1").select("VIN")
    labels = component_labels(seen.join(repeated, "VIN"), "CRASH_ID", "VIN")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    linked = labels.join(sizes, "label")
    return seen.select("CRASH_ID").distinct().join(linked, "CRASH_ID", "left").select(
        "CRASH_ID", F.coalesce("label", "CRASH_ID").alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
