"""One day's matching, the alignment optimum and the make-good backlog."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adrecon.config import RECON
from adrecon.operators.backlog import EXTRA, MAKE_GOOD, MAKE_GOOD_FAR, Backlog, settle, settle_make_goods
from adrecon.operators.matching import AIRING, SLOT, _match_partition, align, match_day, match_spots


def _assign(air, slots, air_code=None, slot_code=None, positional=False):
    return match_day(air, slots, air_code, slot_code, positional)[0]


def test_exact_code_beats_proximity():
    assign, method = match_day([1200, 1285], [1200, 1290], ["2130", None], [None, "2130"])
    assert assign == [1, 0] and method == ["exact", "aligned"]


def test_worked_day_examples():
    assert _assign([600, 1200], [1190]) == [None, 0]
    assert _assign([1200], [600, 1190]) == [1]
    assert _assign([900], [600, 1100]) == [1]
    assert _assign([1200], [1190, 1210]) == [1]
    assert _assign([900], [800, 1000]) == [0]
    assert _assign([600, None], [1200]) == [None, 0]
    assert _assign([1260], [1200]) == [0]


def test_positional_swap_and_veto():
    assert _assign([1230, 1300], [1200, 1232], positional=True) == [1, 0]
    assert _assign([1230, 1240], [1200, 1232], positional=True) == [0, 1]


def test_equal_counts_pair_rank_to_rank():
    assert _assign([1500, 400, 900], [360, 800, 1700]) == [0, 1, 2]


def _walks(a, b):
    """Every way to go from the last airing and slot to the first: 0 pairs both, 1 skips a slot, 2 an airing."""
    if a == b == 0:
        yield ()
        return
    for step, (da, db) in enumerate(((1, 1), (0, 1), (1, 0))):
        if a >= da and b >= db:
            for rest in _walks(a - da, b - db):
                yield (step, *rest)


def _walk_cost(walk, air, slots):
    """Cost and pairs of one walk: 30 for what is skipped, the gap for a pair, 5000 more beyond three hours."""
    a, b, cost, pairs = len(air), len(slots), 0, []
    slot_skip = 10**12 if a >= b > 0 else 30
    for step in walk:
        a, b = a - (step != 1), b - (step != 2)
        if step:
            cost += slot_skip if step == 1 else 30
            continue
        pairs.append((a, b))
        gap = None if None in (air[a], slots[b]) else abs(air[a] - slots[b])
        cost += 1800 if gap is None else gap + 5000 * (gap > 180)
    return cost, walk, pairs[::-1]


_MIN = st.one_of(st.none(), st.integers(min_value=360, max_value=1799), st.sampled_from([600, 615, 630, 660]))


@settings(max_examples=250, deadline=None)
@given(st.lists(_MIN, max_size=5), st.lists(_MIN, max_size=5))
def test_alignment_is_the_first_of_the_cheapest(air, slots):
    best = min(_walk_cost(w, air, slots) for w in _walks(len(air), len(slots)))
    assert align(np.array(air, float), np.array(slots, float)) == best[2]


def _trade_in_turn(air, slots):
    """Rank pairs with trades decided one airing after the other."""
    held = list(range(min(len(air), len(slots))))
    gap = lambda i, j: float("inf") if None in (air[i], slots[j]) else abs(air[i] - slots[j])
    for i in range(len(held) - 1):
        j = held[i]
        if held[i + 1] == j + 1 and gap(i, j + 1) <= 5 and gap(i, j) > 20:
            neighbour = gap(i + 1, j + 1), gap(i + 1, j)
            if not (neighbour[0] <= 20 and neighbour[0] < neighbour[1] and neighbour[1] > gap(i, j)):
                held[i:i + 2] = j + 1, j
    return held


_CLOSE = st.one_of(st.none(), st.integers(min_value=600, max_value=680))


@settings(max_examples=400, deadline=None)
@given(st.lists(_CLOSE, min_size=2, max_size=7))
def test_trades_equal_deciding_in_turn(minutes):
    for shift in (22, 25, 60):
        slots = [600 + shift * k for k in range(len(minutes))]
        assert match_day(minutes, slots, positional=True)[0] == _trade_in_turn(minutes, slots)
        assert match_day([s + 24 for s in slots], slots, positional=True)[0] == _trade_in_turn([s + 24 for s in slots], slots)


@settings(max_examples=150, deadline=None)
@given(st.lists(_MIN, max_size=6), st.lists(_MIN, max_size=6),
       st.lists(st.sampled_from([None, "2030", "730"]), min_size=6, max_size=6),
       st.lists(st.sampled_from([None, "2030", "730"]), min_size=6, max_size=6), st.booleans())
def test_day_matching_laws(air, slots, acodes, scodes, positional):
    assign, method = match_day(air, slots, acodes[:len(air)], scodes[:len(slots)], positional)
    used = [j for j in assign if j is not None]
    assert len(used) == len(set(used))
    free = set(range(len(slots))) - set(used)
    # After matching, no day has both a free slot and an unpaired timed airing.
    assert not (free and any(a is None and m is not None for a, m in zip(assign, air)))
    for i, m in enumerate(method):
        if m == "exact":
            assert acodes[i] == scodes[assign[i]]


def test_backlog_worked_example():
    backlog = Backlog()
    backlog.add(1200)
    backlog.add(1260)
    assert settle(backlog, 390) == (EXTRA, None)
    assert settle(backlog, 600) == (MAKE_GOOD_FAR, 1200)
    assert settle(backlog, 1230) == (MAKE_GOOD, 1260)
    assert settle(backlog, 1380) == (EXTRA, None)
    assert settle(backlog, None) == (EXTRA, None)


def _naive_settle(entries, minute):
    """List-based backlog, the plain reading of the rule."""
    if not entries or minute is None:
        return EXTRA, None
    k = min(range(len(entries)), key=lambda i: (abs(entries[i] - minute), i))
    gap = abs(entries[k] - minute)
    if gap <= 120 or 420 <= minute < 1440:
        m = entries.pop(k)
        return (MAKE_GOOD if gap <= 120 else MAKE_GOOD_FAR), m
    return EXTRA, None


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.one_of(st.none(), st.integers(360, 1799))), max_size=40))
def test_backlog_matches_naive_list(events):
    backlog, entries = Backlog(), []
    for is_slot, minute in events:
        if is_slot:
            if minute is not None:
                backlog.add(minute)
                entries.append(minute)
        else:
            assert settle(backlog, minute) == _naive_settle(entries, minute)


def test_spark_matching_and_backlog(spark):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    # Made-up clients and days: two groups on one channel, plus a second client.
    events = [
        ("c1", "2M", d1, 0, 11, 1200, "2130", None), ("c1", "2M", d1, 0, 12, 1285, None, None),
        ("c1", "2M", d1, 1, 21, 1200, None, "2000"), ("c1", "2M", d1, 1, 22, 1290, "2130", "2130"),
        ("c1", "2M", d2, 0, 13, 600, None, None), ("c1", "2M", d2, 0, 14, 1200, None, None),
        ("c1", "2M", d2, 1, 23, 1190, None, "1950"),
        ("c2", "MBC5", d1, 0, 15, 900, None, None), ("c2", "MBC5", d1, 1, 24, 800, None, "1320"),
        ("c2", "MBC5", d1, 1, 25, 1000, None, "1640"),
    ]
    df = spark.createDataFrame(events, "client string, channel_key string, date date, kind int, id bigint, "
                                       "minute int, code string, label string")
    rows = {(r["client"], r["id"]): r for r in match_spots(df, exact=True).collect()}
    assert rows[("c1", 11)]["partner"] == 22 and rows[("c1", 11)]["method"] == "exact"
    assert rows[("c1", 12)]["partner"] == 21 and rows[("c1", 12)]["partner_label"] == "2000"
    assert rows[("c1", 13)]["partner"] is None and rows[("c1", 14)]["partner"] == 23
    assert rows[("c2", 15)]["partner"] == 24 and rows[("c2", 15)]["method"] == "nearest"
    assert rows[("c2", 25)]["partner"] is None and rows[("c2", 25)]["minute"] == 1000

    airs = spark.createDataFrame([("c1", "2M", d2, 31, 390), ("c1", "2M", d2, 32, 600),
                                  ("c1", "2M", d2, 33, 1230), ("c1", "2M", d2, 34, 1380)],
                                 "client string, channel_key string, date date, row_id bigint, air_minute int")
    missed = spark.createDataFrame([("c1", "2M", d1, 41, 1200), ("c1", "2M", d1, 42, 1260)],
                                   "client string, channel_key string, date date, slot_id bigint, plan_minute int")
    got = {r["row_id"]: (r["comment"], r["consumed_minute"]) for r in settle_make_goods(airs, missed).collect()}
    assert got == {31: (EXTRA, None), 32: (MAKE_GOOD_FAR, 1200), 33: (MAKE_GOOD, 1260), 34: (EXTRA, None)}


def test_backlog_carries_the_settled_slot():
    from adrecon.operators.backlog import settle_entry

    backlog = Backlog()
    backlog.add(1200, (41, "d1"))
    backlog.add(1200, (42, "d2"))
    assert settle_entry(backlog, 1230) == (MAKE_GOOD, 1200, (41, "d1"))
    assert settle_entry(backlog, 1230) == (MAKE_GOOD, 1200, (42, "d2"))
    assert settle_entry(backlog, 1230) == (EXTRA, None, None)


@given(st.lists(st.integers(0, 60), max_size=14), st.lists(st.integers(0, 60), max_size=14))
@settings(max_examples=150, deadline=None)
def test_alignment_in_pieces_is_the_same(air, slots):
    air, slots = np.array(sorted(air), float), np.array(sorted(slots), float)
    assert align(air, slots, cells=1) == align(air, slots)


def test_a_huge_day_takes_little_memory():
    draw = np.random.default_rng(4)
    air, slots = (np.sort(draw.integers(360, 1800, n)).astype(float) for n in (3000, 3600))
    tracemalloc.start()
    pairs = align(air, slots, cells=200_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(pairs) > 2900 and peak < 30e6


@given(st.lists(st.one_of(st.none(), st.integers(0, 40)), max_size=9), st.lists(st.one_of(st.none(), st.integers(0, 40)), max_size=9))
@settings(max_examples=200, deadline=None)
def test_nearest_free_slot_matches_a_search_of_all(air, slots):
    order = lambda x: sorted(x, key=lambda m: (m is None, m or 0))
    air, slots = order(air), order(slots)
    assign, method = match_day(air, slots)
    free = [j for j in range(len(slots)) if j not in [a for a, how in zip(assign, method) if how == "aligned"]]
    for i, minute in enumerate(air):
        if method[i] != "aligned" and minute is not None and free:
            nearest = min(free, key=lambda j: (abs(slots[j] - minute) if slots[j] is not None else 10**9, j))
            assert (assign[i], method[i]) == (nearest, "nearest")
            free.remove(nearest)


def test_days_cut_by_batches_are_matched_whole():
    pick = random.Random(4)
    rows = []
    for day in range(12):
        for kind in (AIRING, SLOT):
            minutes = sorted(pick.choices(range(360, 1800), k=pick.randrange(5)))
            rows += [("c", "2M" if day < 6 else None, day // 2 if day < 6 else day, kind, 100 * len(rows) + i, m, None, f"{kind}{m}")
                     for i, m in enumerate(minutes)]
    rows.sort(key=lambda r: (r[1] is not None, r[2], r[3], r[5]))
    columns = dict(zip(["client", "channel_key", "date", "kind", "id", "minute", "code", "label"], zip(*rows)))
    table = pa.table({name: pa.array(values, pa.string() if name in ("client", "channel_key", "code", "label") else pa.int64())
                      for name, values in columns.items()})

    def matched(size):
        return [r for b in _match_partition(iter(table.to_batches(size)), False, False, RECON) for r in b.to_pylist()]

    whole = matched(len(rows))
    assert [r["id"] for r in whole] == list(columns["id"]) and any(r["partner"] for r in whole)
    for size in range(1, 8):
        assert matched(size) == whole
    partner = {r["id"]: r["partner"] for r in whole if r["partner"] is not None}
    assert all(partner[partner[i]] == i for i in partner)
