"""Numbering rows in a total order within a large partition, without one hot task.

A plain ``row_number()`` over ``partitionBy(client)`` sorts every row of a
client in a single task; with one client holding a large share of all spots
that task becomes the whole job.  Here the order is split into blocks, a
prefix of the sort key (channel, day...).  Rows are numbered within their
block in parallel, and each block's offset comes from a running sum over the
small table of block sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def block_sequence(df: DataFrame, partition: list[str], blocks: list[str],
                   order: list[Column], name: str = "seq") -> DataFrame:
    """Add ``name``: 1, 2, ... per ``partition`` in (blocks, order) order.

    ``blocks`` must be a prefix of the intended sort order (sorted ascending,
    nulls first), and ``order`` must make rows unique within a block.
    """
    keys = partition + blocks
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*partition).orderBy(*[F.asc_nulls_first(b) for b in blocks]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(*keys, (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(offsets, [numbered[k].eqNullSafe(offsets[k]) for k in keys])
        .select(*[numbered[c] for c in df.columns],
                (offsets["_offset"] + numbered["_rn"]).cast("int").alias(name))
    )
