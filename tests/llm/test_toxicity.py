"""Held-out accuracy of toxicity scores, and rows without text or labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from adrecon.llm import jobs
from adrecon.llm.toxicity import fit_toxicity


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = jobs.read(spark, folder, "labels").where("toxic is not null")
    found = jobs.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    caught, toxic, alarms, clean = found.agg(
        F.sum(F.col("predicted") * F.col("toxic")), F.sum("toxic"), F.sum(F.col("predicted") * (1 - F.col("toxic"))),
        F.sum(1 - F.col("toxic"))).first()
    assert toxic >= 50 and caught >= 0.85 * toxic and alarms <= 0.02 * clean


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, "you id!ot"), (None, "x " * 100_000), (5, "***")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, score string")
    labelled = spark.createDataFrame([(f"you are {'an idiot' if i % 3 == 0 else 'a friend'} {i}", int(i % 3 == 0)) for i in range(300)]
                                     + [(None, 1), ("no label", None)], "text string, toxic int")
    for learn in (labelled, labelled.limit(0)):
        found = fit_toxicity(learn).score(docs).collect()
        assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
