"""Contiguous shards of near-equal byte size, cut on a global running sum of sizes.

Documents are put in one total order, by digest of the text and then by id, so
equal texts lie side by side.  Every partition of that order is summed on its
own; a running sum over the partition totals gives each partition its offset,
and so every document its byte position in the whole.  The few large groups of
equal texts get a shard each beforehand, the largest first; the shards' cuts
then lie where the running sum of all other documents fills the room left.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from adrecon.session import materialize

#: A group of equal texts above this share of a shard's size gets its shard before the cuts are made.
LARGE_GROUP_SHARE = 0.01


def _place(groups: list[Row], shards: int, target: float) -> tuple[list[tuple[int, int | None, int]], list[float]]:
    """(digest, shard, first slot among the shard's large groups) of each group, and the room left in each shard.

    The largest goes first, always to the shard with most room; a group that fits into no shard has none.
    """
    room = [(-target, shard) for shard in range(shards)]
    filled, placed = [0] * shards, []
    for g in sorted(groups, key=lambda g: (-g["bytes"], g["digest"])):
        left, shard = room[0]
        if g["bytes"] > -left:
            placed.append((g["digest"], None, 0))
            continue
        heapq.heapreplace(room, (left + g["bytes"], shard))
        placed.append((g["digest"], shard, filled[shard]))
        filled[shard] += g["n"]
    return placed, [-left for left, _ in sorted(room, key=lambda r: r[1])]


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    large_group_share: float = LARGE_GROUP_SHARE) -> DataFrame:
    """One row per row of ``docs``: the id, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's UTF-8 length plus 1; a null text has no bytes and
    the checksum of the empty text.  ``slot`` numbers the rows of a shard from
    0 without gaps.  Equal texts share a shard; only a group for which no
    shard has room, because it is larger than one or because still larger
    groups fill them, is cut like a run of different texts.  Null ids sort
    first; rows that repeat an id and its text each get a slot of their own.
    An empty table gives no rows.

    At most ``shards / large_group_share`` groups are large; their sizes are
    all that reaches the driver.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("crc"), F.xxhash64(text).alias("digest"))
    # Written with its partition number, so that all passes below see the same partitions.
    ranged = rows.repartitionByRange("digest", "id", "size").withColumn("part", F.spark_partition_id())
    order = materialize(spark, ranged, "shard-order")

    target = (order.agg(F.sum("size")).first()[0] or 0) / shards
    sizes = order.groupBy("digest").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    placed, room = _place(sizes.where((F.col("n") > 1) & (F.col("bytes") > large_group_share * target)).collect(), shards, target)
    large = F.broadcast(spark.createDataFrame(placed, "digest long, own_shard int, own_slot long").withColumn("large", F.lit(True)))
    order = order.join(large, "digest", "left").withColumn("free", F.col("own_shard").isNull().cast("long"))

    # Positions count only documents without a shard of their own; rows are numbered among these and among all.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("part").orderBy("digest", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = {"at": F.col("size") * F.col("free"), "free_row": F.col("free"), "row": F.lit(1).cast("long")}
    totals = order.groupBy("part").agg(*[F.sum(c).alias(name) for name, c in counted.items()])
    offsets = totals.select("part", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in counted])
    positions = order.join(F.broadcast(offsets), "part").select(
        "id", "size", "crc", "digest", "large", "own_shard", "own_slot",
        *[(F.col(f"{name}_before") + F.sum(c).over(so_far) - c).alias(name) for name, c in counted.items()])
    positions = materialize(spark, positions, "shard-positions")

    # A small group goes whole to the shard where it begins.
    starts = positions.where("large is null").groupBy("digest").agg(F.min("at").alias("group_at"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").drop("n")
    free = positions.where("own_shard is null")
    free = free.where("large").withColumn("group_at", F.lit(None).cast("long")).unionByName(
        free.where("large is null").join(starts, "digest", "left"))
    open_shards = [shard for shard in range(shards) if room[shard] >= 1] or [0]
    cuts = [float("-inf"), *list(accumulate(room[shard] for shard in open_shards))[:-1], float("inf")]
    if len(open_shards) > 1:
        free = Bucketizer(splits=cuts, inputCol="position", outputCol="range").transform(
            free.withColumn("position", F.coalesce("group_at", "at").cast("double")))
    else:
        free = free.withColumn("range", F.lit(0))
    shard_of = F.array(*map(F.lit, open_shards))[F.col("range").cast("int")]
    free = materialize(spark, free.select("id", "size", "crc", shard_of.alias("shard"), F.col("free_row").alias("row")), "shards")

    # In each shard the cut documents come first, then its large groups.
    filled = free.groupBy("shard").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    own = positions.where("own_shard is not null")
    firsts = own.groupBy("digest").agg(F.min("row").alias("first_row"))
    own = own.join(F.broadcast(firsts), "digest").join(
        F.broadcast(filled.select(F.col("shard").alias("own_shard"), "n")), "own_shard", "left").select(
        "id", "size", "crc", F.col("own_shard").alias("shard"),
        (F.coalesce("n", F.lit(0)) + F.col("own_slot") + F.col("row") - F.col("first_row")).alias("slot"))
    cut = free.join(F.broadcast(filled), "shard").select("id", "size", "crc", "shard", (F.col("row") - F.col("first_row")).alias("slot"))
    return cut.unionByName(own).select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")
