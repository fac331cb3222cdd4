"""Exact duplicates and byte-balanced shards against direct counts over small made-up rows."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from adrecon.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from adrecon.llm.sharding import balanced_shards
from adrecon.llm.simhash import drop_near_duplicates

SCHEMA = "doc_id long, text string, keep_id string, n int"


def _docs(spark):
    rows = [(i, "copied many times" * 9, "x", None) for i in range(200)]
    rows += [(200 + i, f"text {i:03d}", None, i) for i in range(60)]
    rows += [(300, None, None, 1), (301, "", "y", 2), (302, " ", "z", 3), (303, "L" * 300_000, "z", 3),
             (304, "L" * 299_999 + "M", "z", 3), (305, "L" * 300_000, "z", 3), (306, "once", "z", 3),
             (306, "once", "z", 3), (None, "nameless", "z", 3), (None, None, "z", 3)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_duplicates_match_grouping_by_whole_text(spark):
    rows, docs = _docs(spark)
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    found = exact_duplicates(docs, carry={"sha": F.sha2(F.coalesce("text", F.lit("")), 256)}).collect()
    assert len(found) == len(rows)
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_sha[r["sha"]]
        keep = max((i for i in ids if i is not None), default=None)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(ids), r["doc_id"] == keep)


def test_dropping_duplicates_keeps_columns_and_one_of_each_text(spark):
    rows, docs = _docs(spark)
    left = drop_exact_duplicates(docs.where("doc_id is not null and doc_id <> 306"))
    assert left.columns == docs.columns
    texts = [r["text"] or "" for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({t or "" for i, t, *_ in rows if i not in (None, 306)})


def test_one_row_of_each_text_stays_when_ids_repeat_or_are_missing(spark):
    rows = [(1, "copied"), (2, "copied"), (1, "another text of the same id"), (3, "whole row"), (3, "whole row"), (None, "nameless"),
            (None, "nameless"), (None, "copied")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted([(2, "copied"), (1, "another text of the same id"), (3, "whole row"), (None, "nameless")], key=str)
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect()), key=str) == expected
    texts = [r["text"] for r in drop_near_duplicates(docs).collect()]
    assert sorted(texts) == sorted({t for _, t in rows})


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == balanced_shards(docs, 8).count() == 0


def test_shards_are_contiguous_even_and_gapless(spark):
    rows = [(i, f"{i} " * (1 + i % 97), None, i) for i in range(4000)]
    rows += [(5000 + i, "a text that was copied again and again", None, 0) for i in range(3000)]
    rows += [(9000, None, None, 0), (9001, "twice é", None, 0), (9002, "twice é", None, 0), (9002, "twice é", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = balanced_shards(docs, 8).collect()
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t, *_ in rows}
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    target = sum(sizes.values()) / 8
    assert all(abs(s - target) <= 0.03 * target for s in sizes.values())
    assert len({r["shard"] for r in found if r["doc_id"] in (9001, 9002)}) == 1


def test_groups_large_or_not_get_the_same_decisions(spark, monkeypatch):
    _, docs = _docs(spark)
    decisions = []
    for most in (1, 4, 100_000):  # no group, only the largest one, and every group counts as large
        monkeypatch.setattr("adrecon.llm.exact_dedup.LARGE_GROUPS", most)
        decisions.append(sorted(map(tuple, exact_duplicates(docs).collect()), key=repr))
    assert decisions[0] == decisions[1] == decisions[2]


def test_equal_texts_share_a_shard(spark):
    rows = [(i, f"{i} " * (1 + i % 31)) for i in range(3000)]
    rows += [(10_000 * (g + 1) + i, f"copied text number {g} " * 3) for g in range(12) for i in range(300)]
    rows += [(900_000 + i, "copied far too often for a single shard") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    shards, slots, sizes = defaultdict(set), defaultdict(list), defaultdict(int)
    texts = dict(rows)
    for r in balanced_shards(docs, 8).collect():
        shards[texts[r["doc_id"]]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert [t for t, s in shards.items() if len(s) > 1] == ["copied far too often for a single shard"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(rows)
    assert max(sizes.values()) - min(sizes.values()) <= 0.03 * sum(sizes.values()) / 8


def test_shards_filled_by_single_groups(spark):
    docs = spark.createDataFrame([(i, "abcd"[i % 4] * 9) for i in range(40)], "doc_id long, text string")
    found = balanced_shards(docs, 4).collect()
    assert sorted((r["shard"], r["slot"]) for r in found) == [(s, n) for s in range(4) for n in range(10)]
    assert len({(r["text_crc32"], r["shard"]) for r in found}) == 4
