"""Whole reconciliation jobs against a plain-Python walk of the same tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from adrecon.jobs import reconciliation as R
from adrecon.plans.reconcile import Reconciliation
from adrecon.sources.tables import read_table

COLUMNS = ["client", "seq", "row_id", "slot_id", "date", "channel_key", "channel", "air_minute", "plan_minute",
           "plan_code", "comment"]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("layout", ["A", "B"])
def test_report_laws(spark, tiny, layout):
    r = R.reconciliation(spark, tiny, layout)
    report = r.report
    # every windowed airing appears exactly once
    airs = r.airings.select("row_id")
    rep_airs = report.where(F.col("row_id").isNotNull()).select("row_id")
    assert rep_airs.count() == airs.count() == rep_airs.distinct().count()
    # every slot of a group is paired or reported once per client
    slots = r.group_slots.select("client", "slot_id")
    rep_slots = report.where(F.col("slot_id").isNotNull()).select("client", "slot_id")
    assert rep_slots.count() == rep_slots.distinct().count() == slots.count()
    # seq runs 1..n per client
    per_client = report.groupBy("client").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("m"),
                                               F.countDistinct("seq").alias("d"))
    assert per_client.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_shuffled_input_changes_nothing(spark, tiny):
    log = read_table(spark, tiny, "airing_log_b")
    plan = read_table(spark, tiny, "plan_cells")
    base = _rows(Reconciliation(spark, log, plan, "B").report, COLUMNS)
    random.seed(7)
    shuffled_log = log.repartition(5, F.rand(seed=random.randint(0, 100)))
    shuffled_plan = plan.repartition(3, F.rand(seed=3))
    again = _rows(Reconciliation(spark, shuffled_log, shuffled_plan, "B").report, COLUMNS)
    assert base == again


@pytest.mark.parametrize("column,field", [("heurep", "time"), ("datep", "date")])
def test_missing_key_column_fails_clearly(spark, tiny, column, field):
    log = read_table(spark, tiny, "airing_log_a").drop(column)
    plan = read_table(spark, tiny, "plan_cells")
    with pytest.raises(ValueError, match=field):
        Reconciliation(spark, log, plan, "A").airings


def test_renamed_headers_and_unreadable_dates(spark, tiny):
    log, plan = read_table(spark, tiny, "airing_log_a"), read_table(spark, tiny, "plan_cells")
    base = Reconciliation(spark, log, plan, "A").airings.where("row_id % 7 <> 0")
    text_dates = F.when(F.col("row_id") % 7 == 0, "soon").otherwise(F.col("datep").cast("string"))
    odd = log.withColumn("Date P", text_dates).drop("datep")
    cols = ["row_id", "date", "client", "air_minute"]
    assert _rows(Reconciliation(spark, odd, plan, "A").airings, cols) == _rows(base, cols)


def test_make_good_lag_points_at_earlier_missed_slots(spark, tiny):
    lag = R.make_good_lag(spark, tiny, "B")
    report = R.reconciliation(spark, tiny, "B").report
    made_good = report.where(F.col("comment").isin("Compensation", "Compensation (loin)"))
    assert lag.count() == made_good.count()
    missed = report.where(F.col("comment") == "Non diffusé").select(
        "client", "channel_key", "slot_id", F.col("date").alias("missed_date"))
    joined = lag.join(missed, ["client", "channel_key", "slot_id", "missed_date"])
    assert joined.count() == lag.count()
    assert lag.where(F.col("lag_days") < 1).count() == 0
    assert lag.select("client", "slot_id").distinct().count() == lag.count()
