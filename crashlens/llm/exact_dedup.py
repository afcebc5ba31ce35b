"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Every round splits the remaining groups by the next run of bytes of their texts. A document alone in
its group is unique and leaves; a group whose texts have ended holds equal texts. Only the other
groups go on, so after the first round little more than the copies is left. Texts are compared byte by
byte to their end, never by a digest.

Runs get longer from round to round, so even very long texts take a few rounds. A round counts groups
map-side before it shuffles, and stores and numbers those that go on. A bitmap of their hashes, of bounded size, goes to
all tasks first, so that hardly any text known to be unique is shuffled. Joined with the stored groups, the rows of a very
large one can be split over several tasks by adaptive execution. Each round is stored in the shared folder, which also cuts its lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import whole_text
from crashlens.session import run_folder

#: Bytes compared in the first round, and how much longer each further run is.
FIRST_RUN, GROWTH, LONGEST_RUN = 64, 8, 1 << 20
#: Bits of the bitmap of groups that go on (4 MiB). With more groups than bits, more unique texts are shuffled.
GROUP_BITS = 1 << 25


def normal_text(text: Column | None = None) -> Column:
    """A text without ASCII white space, by which texts are compared."""
    return F.translate(whole_text() if text is None else text, " \t\n\x0b\f\r", "")


def normal_digest() -> Column:
    return F.sha2(normal_text().cast("binary"), 256).alias("normal_sha256")


def _maybe_in(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``rows`` whose group and run may be among ``groups``: all that are, and few others."""
    bit = F.pmod(F.xxhash64("group", "run"), F.lit(GROUP_BITS))
    bitmap = groups.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(bit) == F.col("bucket"))
        .where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("bucket", "bits")
    )


def equal_texts(documents: DataFrame) -> DataFrame:
    """``(doc_id, normal_sha256, keep_id, group_size)`` of every document whose text occurs more than once.

    Texts are equal when they are identical without ASCII white space; NULL counts as empty. The document
    with the longest original text is kept, the smallest ``doc_id`` of equally long ones.

    Rows with a NULL ``doc_id`` take no part. Rows that share an id are documents of their own, told apart by the digest of their
    texts without white space; those with equal texts each count in ``group_size`` and get one row here. Other columns are
    ignored. No duplicates or no rows: empty.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "equal_texts")
    active = documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", normal_digest(), F.length(whole_text()).alias("characters"), F.lit(0).cast("long").alias("group"),
        normal_text().cast("binary").alias("rest"),
    )
    run, rounds = FIRST_RUN, []
    while True:
        split = active.select(
            "doc_id", "normal_sha256", "characters", "group",
            F.substring("rest", 1, run).alias("run"), F.expr(f"substring(rest, {run + 1})").alias("rest"),
        )
        groups = f"{folder}/groups-{len(rounds)}"
        (
            split.groupBy("group", "run")
            .agg(F.min(F.struct(-F.col("characters"), "doc_id")).alias("best"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1").withColumn("next", F.monotonically_increasing_id()).write.parquet(groups)
        )
        rounds.append(f"{folder}/{len(rounds)}")
        going_on = spark.read.parquet(groups)
        _maybe_in(split, going_on).join(going_on, ["group", "run"]).select(
            "doc_id", "normal_sha256", "characters", F.col("next").alias("group"), F.col("best.doc_id").alias("keep_id"), "group_size",
            (F.octet_length("run") < run).alias("ended"), "rest",
        ).write.parquet(rounds[-1])
        active = spark.read.parquet(rounds[-1]).where("NOT ended")
        if active.isEmpty():
            break
        run = min(run * GROWTH, LONGEST_RUN)
    return (
        spark.read.parquet(*rounds).where("ended")
        .select("doc_id", "normal_sha256", "keep_id", "group_size").distinct()
    )


def mark_duplicates(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``normal_sha256``.

    ``keep_id`` names the document that stays for this text, ``kept`` whether it is this one. A unique
    text, and a row without ``doc_id``, is a group of one that stays. Rows alike in id and text are kept or dropped together. ``normal_sha256`` is the digest of the text
    without white space. See :func:`equal_texts` for the rules.
    """
    digests = documents.select("doc_id", normal_digest())
    keep = F.coalesce("keep_id", "doc_id")
    return digests.join(equal_texts(documents), ["doc_id", "normal_sha256"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "normal_sha256",
    )
