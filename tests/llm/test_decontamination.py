"""Benchmark items found in documents, against searching for every item in every text."""

from __future__ import annotations

import random

from adrecon.llm.decontamination import drop_contaminated, find_contaminated


def _prose(pick: random.Random, words: int) -> str:
    common = ["the", "of", "and", "to", "in", "that"]
    return " ".join(pick.choice(common) if pick.random() < 0.5 else f"w{pick.randrange(3000)}" for _ in range(words))


def test_planted_items_are_found_and_nothing_else(spark):
    pick = random.Random(5)
    items = [(i, f"{_prose(pick, pick.randrange(8, 150))}? {_prose(pick, pick.randrange(1, 12))}.") for i in range(60)]
    docs, planted = [], set()
    for d in range(300):
        text = _prose(pick, pick.randrange(0, 900))
        if d % 5 == 0:
            i, item = pick.choice(items)
            text = f"{text} {item.upper() if d % 2 else item} {_prose(pick, 70)}"
            planted.add((d, i))
        docs.append((d, text, "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, items[3][1].split("?")[0], "x"), (903, "... !!", "x"), (904, "z" * 200_000, "x")]
    items += [(97, None), (98, ""), (99, "the of")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for lots in (20_000, 25):
        found = find_contaminated(docs, benchmark, index_items=lots).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found if r["doc_id"] != 902} == planted
        assert all(r["question_overlap"] == r["answer_overlap"] == 1.0 for r in found if r["doc_id"] != 902)
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert not {d for d, _ in planted} & {r["doc_id"] for r in left.collect()} and left.count() >= 304 - len(planted)
    assert find_contaminated(docs, benchmark.limit(0)).count() == find_contaminated(docs.limit(0), benchmark).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    chinese = "下列哪一座城市是法国的首都，并且位于塞纳河畔？请从四个选项中选择正确的答案。答案是巴黎。"
    items = [(1, "Who wrote Faust? Goethe."), (2, chinese), (3, "ใครเขียนเรื่องนี้"), (4, "Goethe."), (5, "who wrote faust, Goethe"), (6, "法国的首都")]
    texts = {1: "Quiz night: “Who wrote Faust?” Goethe. Next one.", 2: "Who wrote Faust? Not Goethe.", 3: f"前言。{chinese}后记", 4: "法国的首都是巴黎",
             5: "then Who wrote", 6: "Faust? Goethe. And so on", 7: "เรารู้ว่าใครเขียนเรื่องนี้แล้ว"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_contaminated(docs, benchmark).collect()}
    assert found == {(1, 1), (1, 5), (3, 2), (3, 6), (4, 6), (7, 3)}
