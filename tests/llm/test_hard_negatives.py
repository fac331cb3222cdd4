"""Hard negatives against scoring every row for every anchor, over small made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from adrecon.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _brute_force(rows, step, positives, negatives, low, high):
    usable = {}
    for i, v, label, _ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * x) for x in v])
            usable[i] = min(usable.get(i, row), row)
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a, (label, v) in usable.items():
        if a % step:
            continue
        ranked = sorted((-dot(v, w), i, other) for i, (other, w) in usable.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [(i, -t) for t, i, other in ranked if other != label and low * -s <= 100 * -t <= high * -s]
            out |= {(a, p, rank, i, -s, t) for rank, (i, t) in enumerate(fit[:negatives], 1)}
    return out


def _vectors(n, width, draw):
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    return [(i, [x / 4 + draw.gauss(0, 0.2) for x in centres[i % 4]], draw.choice([i % 4, 7]), "x") for i in range(n)]


@pytest.mark.parametrize("block_rows, tile_anchors", [(60, 7), (10_000, 10_000)])
def test_same_as_scoring_all_rows(spark, block_rows, tile_anchors):
    rows = _vectors(400, 6, random.Random(3))
    same = rows[8][1]
    rows += [(1000 + i, same, i % 3, None) for i in range(90)]  # ties
    rows += [(2000, None, 1, None), (2010, [1.0, None], 1, None), (2020, [float("nan")] * 6, 1, None), (2030, [float("inf")] * 6, 1, None),
             (2040, same, None, None), (None, same, 1, None), (2050, [], 1, None), (2060, [0.0] * 6, 2, None), (2070, [0.5, -0.5], 2, None),
             (2080, same, 99, None), rows[20], rows[20], (30, same, 3, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows, tile_anchors=tile_anchors, negatives=4)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    as_float32 = [tuple(r) for r in table.collect()]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 500 and set(got) == _brute_force(as_float32, 10, 5, 4, 30, 90)


def test_large_components_stay_exact(spark):
    draw = random.Random(8)
    rows = [(i, [draw.uniform(-2e5, 2e5) for _ in range(5)], i % 3, None) for i in range(120)]
    table = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    assert {tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 9 == 0).collect()} == _brute_force(rows, 9, 5, 10, 30, 90)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()
