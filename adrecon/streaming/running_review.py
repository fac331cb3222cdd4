"""Market reviews kept current while spend rows arrive.

Every batch adds its sums per sector, year, month, medium, support and brand
to a stored cube.  Sums of sums are sums, so the reviews of the sectors that a
batch touches follow from the cube alone, and earlier spend rows are never
read again.  Other sectors' reviews stay as they are.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.plans import commentary
from adrecon.plans.review import SpendReview, conform_spend, summed
from adrecon.session import write_by_folder
from adrecon.streaming.stored_runs import StoredRuns

#: Sectors are dealt into this many buckets; a batch reads only the buckets of the sectors it touches.
BUCKETS = 16

#: After this many batches their sums are added up into one part.
PARTS_APART = 32

#: The stored tables of a review: their columns, and the rows of each from a review's stages.
REVIEW_TABLES = {
    "charts": ("sector string, chart string, series string, position int, category string, value double", commentary.chart_data),
    "figures": (None, lambda review: review.segment_kpis),
    "commentary": ("sector string, section string, text string",
                   lambda review: commentary.review_commentary(review).unionByName(commentary.media_commentary(review).drop("media"))),
}


class RunningReview(StoredRuns):
    """The reviews of all sectors over growing spend rows, with all their state under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, folder, {"cube": [], "batch": -1}, "sector", buckets)

    def add(self, raw: DataFrame, batch: int | None = None) -> None:
        """Take in new spend rows and renew the reviews of their sectors.

        Rows without a sector change nothing.  A numbered ``batch`` that was taken in before is passed over.
        """
        if batch is not None and batch <= self.state["batch"]:
            return
        part = str(time.time_ns())
        rows = conform_spend(raw).where("sector <> ''")
        self._store(summed(rows.withColumn("max_spend", F.col("spend"))), "cube", part)
        new = self.spark.read.schema("sector string, bucket int").parquet(self._path("cube", f"part={part}"))
        touched = new.select("sector").distinct().persist()
        buckets = [r[0] for r in new.select("bucket").distinct().collect()]
        if buckets:
            cube = self._stored("cube").where(F.col("bucket").isin(buckets)).join(touched, "sector", "left_semi")
            review = SpendReview(cube.drop("bucket"), persist=True)
            for name, (_, table) in REVIEW_TABLES.items():
                write_by_folder(table(review), self._path(name), ["sector"])
        touched.unpersist()
        if len(self.state["cube"]) > PARTS_APART:
            self._store(summed(self._stored("cube").drop("bucket")), "cube", f"{part}-all", instead=True)
        if batch is not None:
            self.state["batch"] = batch
        self._save_progress()

    def table(self, name: str) -> DataFrame:
        """One of ``REVIEW_TABLES`` for every sector seen so far."""
        schema = REVIEW_TABLES[name][0]
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self._path(name)).drop("sector_folder")
