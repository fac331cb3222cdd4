"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm.

For an anchor and each of its closest rows of the same label, hard negatives
are the closest rows of other labels whose score lies in a window below the
positive's.  Rows are dealt out in blocks, anchors in tiles, and every tile
meets every block in a task of its own.  There, each dimension keeps the
block's rows in order of that component.  An anchor reads these lists from
the end that its own component's sign favours, scores the rows it meets, and
stops once no row further down any list can enter a result.  The best rows of
each block are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrecon.session import materialize, ship_package

#: Rows of a block and anchors of a tile; together they bound a task's memory.
BLOCK_ROWS = 32_768
TILE_ANCHORS = 2_048

#: Scores are exact 64-bit integers as long as scaled components stay below this.
MAX_COMPONENT = 2**26

#: Entries that an anchor reads from each list before it first checks whether to stop; then twice as many each time.
FIRST_READ = 32

ALL = (np.iinfo(np.int64).min, np.iinfo(np.int64).max)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", block_rows: int = BLOCK_ROWS,
                        tile_anchors: int = TILE_ANCHORS) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    A component x counts as ``floor(scale * x)``, and a score is the inner
    product of two rows; shorter vectors are filled up with zeros.  Higher
    scores come first, then smaller ids.  Each anchor has the first
    ``positives`` other rows of its label, and each of those the first
    ``negatives`` rows of other labels that score between ``window`` percent
    of the positive's score, both ends included.

    Rows without an id, label or vector, with a null or non-finite component,
    or with one of ``MAX_COMPONENT`` and more after scaling take no part.  Of rows
    that repeat an id, the one with the smallest label and vector counts.
    Other columns are ignored.  An empty table, an anchor alone in its label
    and a positive without rows in its window give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < MAX_COMPONENT))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(usable, F.lit(False)))
    rows = rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_col).cast("long").alias("label"), scaled.alias("vector"), is_anchor.alias("anchor"))).alias("row"))
    rows = materialize(spark, rows.select("id", "row.*"), "vectors")
    anchors = rows.where("anchor").drop("anchor")
    grid = ceil(anchors.count() / tile_anchors), ceil(rows.count() / block_rows)

    nothing_asked = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("score")))
    found = _search(anchors.withColumn("chosen", nothing_asked), rows, grid, positives, None)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives).groupBy(F.col("anchor_id").alias("id")) \
        .agg(F.collect_list(F.struct(F.col("id").alias("positive_id"), "score")).alias("chosen"))
    chosen = materialize(spark, chosen, "positives")

    found = _search(anchors.join(chosen, "id"), rows, grid, negatives, window)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                         F.col("score").alias("negative_score"))


def _search(anchors: DataFrame, rows: DataFrame, grid: tuple[int, int], k: int, window: tuple[int, int] | None) -> DataFrame:
    """Each block's first ``k`` rows for every anchor and every positive in its column ``chosen``.

    Rows of other labels are searched in the ``window`` below each positive; without a window, those of the anchor's label.
    """
    tiles, blocks = (max(n, 1) for n in grid)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    cells = anchors.select("id", "label", "vector", "chosen", dealt(tiles).alias("tile"), every(blocks).alias("block")).unionByName(
        rows.select("id", "label", "vector", F.lit(None).alias("chosen"), every(tiles).alias("tile"), dealt(blocks).alias("block")))
    return cells.groupBy("tile", "block").applyInArrow(
        lambda cell: _search_cell(cell, k, window), "anchor_id long, positive_id long, positive_score long, id long, score long")


def _search_cell(cell: pa.Table, k: int, window: tuple[int, int] | None) -> pa.Table:
    cell = cell.sort_by("id").combine_chunks()
    ids, labels, vectors = cell["id"].to_numpy(), cell["label"].to_numpy(), _matrix(cell["vector"])
    asks = cell["chosen"].is_valid().to_numpy()
    groups = [(asks, ~asks)] if window else [(asks & (labels == x), ~asks & (labels == x)) for x in np.unique(labels[asks])]
    columns: list[list] = [[], [], [], [], []]
    for asking, answering in groups:
        block = Block(ids[answering], vectors[answering])
        for at in np.flatnonzero(asking):
            positives = cell["chosen"][int(at)].as_py()
            limits = [(-(-p["score"] * window[0] // 100), p["score"] * window[1] // 100) for p in positives] if window else [ALL]
            barred = labels[answering] == labels[at] if window else block.ids == ids[at]
            for positive, (found, scores) in zip(positives, block.best(vectors[at], limits, k, barred)):
                n = len(found)
                for column, values in zip(columns, ([ids[at]] * n, [positive["positive_id"]] * n, [positive["score"]] * n, block.ids[found], scores)):
                    column.extend(values)
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """All vectors as rows of one matrix, in floating point if every inner product is exact in it."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    width = max(lengths.max(initial=0), 1)
    exact = float(np.abs(values).max(initial=0)) ** 2 * width < 2**53
    matrix = np.zeros((len(lengths), width), np.float64 if exact else np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


class Block:
    """Rows in order of id, with a list of them for each dimension in order of that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(vectors.T, axis=1, kind="stable").astype(np.int32)

    def best(self, anchor: np.ndarray, windows: list[tuple[int, int]], k: int,
             barred: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, both ends included, the first ``k`` rows and their scores, without the barred rows."""
        scores, met = self._score_until_settled(anchor, windows, k, barred)
        met &= ~barred
        for low, high in windows:
            rows = np.flatnonzero(met & (scores >= low) & (scores <= high))
            if len(rows) > k:
                # Rows lie in order of id, so of those that tie for the last places the first ones stay.
                last = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
                above, equal = rows[scores[rows] > last], rows[scores[rows] == last]
                rows = np.concatenate([above, equal[:k - len(above)]])
            yield rows, scores[rows]

    def _score_until_settled(self, anchor, windows, k, barred) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.ids)
        scores, met = np.zeros(n, np.int64), np.zeros(n, bool)
        rising, falling = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        used = np.concatenate([rising, falling])
        if not len(used):  # every score is 0
            return scores, np.ones(n, bool)
        read, step = 0, FIRST_READ
        while read < n:
            to = min(n, read + step)
            new = np.zeros(n, bool)
            new[self.lists[rising, read:to]] = True
            new[self.lists[falling, n - to:n - read]] = True
            new = np.flatnonzero(new & ~met)
            scores[new] = self.vectors[new] @ anchor
            met[new] = True
            read, step = to, step * 2
            # No row that is still unmet can score higher than the last entries read would together.
            last = np.concatenate([self.lists[rising, to - 1], self.lists[falling, n - to]])
            threshold = int(self.vectors[last, used] @ anchor[used])
            if met.all() or self._settled(scores, met & ~barred, threshold, windows, k):
                break
        return scores, met

    @staticmethod
    def _settled(scores, eligible, threshold, windows, k) -> bool:
        """Whether every window has ``k`` rows strictly above the threshold, or lies above it as a whole."""
        above = scores[eligible & (scores > threshold)]
        return all(threshold < low or np.count_nonzero((above >= low) & (above <= high)) >= k for low, high in windows)
