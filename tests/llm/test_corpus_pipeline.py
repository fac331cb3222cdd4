"""The whole pipeline on a few made-up documents with one case for every stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    pick = random.Random(2)
    english = lambda n: " ".join(pick.choice("the and of house water with from river people small green walking".split()) + str()
                                 if pick.random() < 0.6 else "".join(pick.choices("abdegilmnorstu", k=6)) for _ in range(n))
    texts = {i: english(150) for i in range(40)}
    item = english(30)
    texts |= {50: texts[1], 51: texts[2] + " end", 52: f"{english(60)} {item} {english(60)}", 53: "123 456 !!", 54: None}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == set(range(40)) - {1} | {50}
    assert all(r["exact"] and r["token_ids"] for r in found)
