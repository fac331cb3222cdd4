"""SimHash groups against comparing every pair of fingerprints."""

from __future__ import annotations

import random

import numpy as np

from adrecon.llm import simhash
from adrecon.llm.components import connected_components


def _groups(values: dict) -> dict:
    """Smallest key reachable over pairs at most four bits apart, by comparing all pairs."""
    ids = sorted(values)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (values[a] ^ values[b]).bit_count() <= 4:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_fingerprint_is_a_majority_of_shingle_hashes():
    import xxhash

    text = "One  two\tTHREE four five six É one two three four"
    words = "one two three four five six É one two three four".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def _close_values(n: int) -> dict:
    pick = random.Random(11)
    centres = [pick.getrandbits(64) for _ in range(40)]
    return {i: pick.choice(centres) ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(0, 6))) for i in range(n)}


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    values = _close_values(900)
    signed = {i: int(np.uint64(v).astype(np.int64)) for i, v in values.items()}
    fps = spark.createDataFrame([(v,) for v in set(signed.values())], "fp long")
    for parts in (None, [simhash.Part(tuple(range(30)), 2), simhash.Part(tuple(range(30, 64)), 1)]):
        if parts:
            monkeypatch.setattr(simhash, "plan_parts", lambda *_: parts)
        members = {r["node"]: r["component"] for r in connected_components(simhash.near_links(fps)).collect()}
        found = {}
        for i in sorted(values):
            found.setdefault(members.get(signed[i], signed[i]), i)
        assert {i: found[members.get(signed[i], signed[i])] for i in values} == _groups(values)


def test_allowances_leave_no_gap():
    together = np.full((64, 64), 250.0)
    np.fill_diagonal(together, 500.0)
    for n in (0, 10, 10**6, 10**10):
        parts = simhash.plan_parts(n, together * n / 1000)
        bits = [b for p in parts for b in p.bits]
        assert len(bits) == len(set(bits)) and sum(p.allowance + 1 for p in parts) == 5
    assert max(p.allowance for p in simhash.plan_parts(10**10, together * 10**7)) > 0


def test_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(9, base), (4, base.replace("word399", "other")), (7, base.upper()), (3, None), (8, "  "), (5, "quite different"),
            (None, base), (11, "L" * 200_000), (11, "L" * 200_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == {9: 4, 4: 4, 7: 4, None: 4, 3: 3, 8: 3, 5: 5, 11: 11}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id is not null").collect()) == [3, 4, 5, 11]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(400)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{1000 + i: 1000 for i in range(400)}}
