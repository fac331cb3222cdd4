"""Monitoring volume and data-quality jobs over the airing logs and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.jobs.reconciliation import reconciliation
from adrecon.sources.tables import read_table


def daily_plan_vs_aired_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Aired spots, booked slots, aired clients and booked brands per channel and month (layout A)."""
    r = reconciliation(spark, folder, "A")
    month = F.trunc("date", "month").alias("month")
    aired = (r.airings.where(F.col("channel").isNotNull())
             .groupBy("channel_key", month)
             .agg(F.count(F.lit(1)).alias("aired_spots"), F.countDistinct("client").alias("clients_aired")))
    lo, hi = r.window if r.window else (None, None)
    plan = r.plan.where(F.col("date").between(F.lit(lo), F.lit(hi)) if lo else F.lit(False))
    booked = (plan.groupBy("channel_key", F.trunc("date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("booked_slots"), F.countDistinct("brand_key").alias("brands_booked")))
    keys = ["channel_key", "month"]
    out = aired.join(booked, [aired[k].eqNullSafe(booked[k]) for k in keys], "full_outer")
    return out.select(
        F.coalesce(aired["channel_key"], booked["channel_key"]).alias("channel_key"),
        F.coalesce(aired["month"], booked["month"]).alias("month"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("aired_spots", "booked_slots", "clients_aired", "brands_booked")],
    )


def late_airing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Air days that received rows two or more days late, per log layout."""
    a = read_table(spark, folder, "airing_log_a").select(
        F.lit("A").alias("layout"), F.col("datep").alias("date"), "received_at")
    b = read_table(spark, folder, "airing_log_b").select(
        F.lit("B").alias("layout"), F.col("date").alias("date"), "received_at")
    rows = a.unionByName(b).where(F.col("date").isNotNull())
    late = F.datediff(F.to_date("received_at"), F.col("date")) >= 2
    return (rows.groupBy("layout", "date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("n_late"),
                 F.min(F.when(late, F.col("received_at"))).alias("first_late_at"))
            .where(F.col("n_late") > 0))


def approx_spot_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of aired minus booked minute, per channel and month."""
    pairs = reconciliation(spark, folder, "B").pairs.where(
        F.col("air_minute").isNotNull() & F.col("plan_minute").isNotNull())
    delay = (F.col("air_minute") - F.col("plan_minute")).alias("delay")
    q = F.percentile_approx("delay", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = (pairs.select("channel_key", F.trunc("date", "month").alias("month"), delay)
           .groupBy("channel_key", "month").agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("q")))
    return out.select("channel_key", "month", "n_pairs",
                      *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])
