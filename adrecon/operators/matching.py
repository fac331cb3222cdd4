"""One-to-one matching of aired spots to booked slots, per client, channel and day.

The rules are sequential within one day (each step consumes slots the next
step can no longer use), but days are independent of each other.  So the
Spark side hash-partitions the day's events on (client, channel_key, date),
sorts each partition, and streams it through ``mapInArrow``: a task holds one
day of one client and channel at a time, never a whole partition or a whole
client.

Steps of a day, in order:

1. exact: the k-th airing carrying a screen code takes the k-th slot with the
   same code digits, whatever the time gap (layout B only);
2. aligned: a minimum-cost order-preserving alignment of what is left
   (``align``), or, as an alternative, rank pairing with neighbour swaps
   (``match_day(positional=True)``);
3. nearest: each still unpaired timed airing, in airing order, takes the
   nearest free slot.  There is no distance limit.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.config import RECON, ReconConfig
from adrecon.operators.backlog import Backlog
from adrecon.session import ship_package

#: Entries of the table of least costs worked on at once, some 100 MB.
CELLS = 4_000_000

#: Up to so many pairs of an airing and a slot, plain lists are faster than arrays.
FEW_PAIRS = 300

GROUP_KEYS = ["client", "channel_key", "date"]
AIRING, SLOT = 0, 1

MATCH_SCHEMA = (
    "client string, channel_key string, date date, kind int, id bigint, "
    "partner bigint, method string, gap int, minute int, partner_minute int, "
    "label string, partner_label string"
)
_OUT_COLS = ["client", "channel_key", "date", "kind", "id", "partner", "method", "gap", "minute",
             "partner_minute", "label", "partner_label"]


def _gaps(air: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Minutes between airings and slots; infinite where either minute is unknown (NaN)."""
    gaps = np.abs(air - slots)
    return np.where(np.isnan(gaps), np.inf, gaps)


def pair_costs(air: np.ndarray, slots: np.ndarray, cfg: ReconConfig = RECON) -> np.ndarray:
    """What pairing each airing (rows) with each slot (columns) costs."""
    gaps = _gaps(air[:, None], slots[None, :])
    costs = np.where(gaps > cfg.soft_match_limit, gaps + cfg.far_match_surcharge, gaps)
    return np.where(np.isinf(gaps), cfg.untimed_match_cost, costs).astype(np.int64)


def align(air: np.ndarray, slots: np.ndarray, cfg: ReconConfig = RECON, cells: int = CELLS) -> list[tuple[int, int]]:
    """The cheapest pairing of airings with slots in which no two pairs cross.

    ``pair_costs`` apply to pairs, ``skip_airing_cost`` to an airing left over
    and ``skip_slot_cost`` to a slot left over, or ``forced_slot_skip_cost``
    where airings suffice for all slots.  Of equally cheap pairings, seen from
    the end of the day, the one that pairs earlier wins, then the one that
    leaves a slot over.

    Row i of the table of least costs has those of the first i airings with
    the first 0, 1, 2... slots.  Only every so many rows are kept, and the
    rows between two of them are worked out again on the way back, so that
    even a day of many thousand spots takes little memory.
    """
    n, m = len(air), len(slots)
    if n == m:
        return [(i, i) for i in range(n)]
    if n * m <= min(FEW_PAIRS, cells):
        return _align_few(air.tolist(), slots.tolist(), cfg)
    slot_cost = cfg.skip_slot_cost if n < m else cfg.forced_slot_skip_cost
    left_over = slot_cost * np.arange(m + 1, dtype=np.int64)
    step = max(isqrt(n), cells // (m + 1), 1)
    kept = [left_over]
    for start in range(0, n - step, step):
        kept.append(_least_costs(kept[-1], pair_costs(air[start:start + step], slots, cfg), left_over, cfg)[-1].copy())

    pairs, end = [], m
    for block in range(len(kept) - 1, -1, -1):
        start = block * step
        costs = pair_costs(air[start:start + step], slots, cfg)
        cheapest = _least_costs(kept[block], costs, left_over, cfg)
        paired = cheapest[1:, 1:] == cheapest[:-1, :-1] + costs
        skipped = cheapest[1:, 1:] == cheapest[1:, :-1] + slot_cost
        for i in range(len(costs) - 1, -1, -1):
            # The airing's last slot that it may pair with, if only slots left over lie behind it.
            while end and not paired[i, end - 1] and skipped[i, end - 1]:
                end -= 1
            if end and paired[i, end - 1]:
                end -= 1
                pairs.append((start + i, end))
    return pairs[::-1]


def _align_few(air: list[float], slots: list[float], cfg: ReconConfig) -> list[tuple[int, int]]:
    """``align`` of a day with few spots, with the whole table of least costs in lists."""
    slot_cost = cfg.skip_slot_cost if len(air) < len(slots) else cfg.forced_slot_skip_cost
    row = [slot_cost * j for j in range(len(slots) + 1)]
    table, costs = [row], []
    for a in air:
        gaps = [abs(a - s) for s in slots]
        # The gap to or from an unknown minute is NaN, which equals nothing.
        cost = [cfg.untimed_match_cost if g != g else g + cfg.far_match_surcharge if g > cfg.soft_match_limit else g for g in gaps]
        least = row[0] + cfg.skip_airing_cost
        below = [least]
        for j, c in enumerate(cost):
            least = min(row[j + 1] + cfg.skip_airing_cost, row[j] + c, least + slot_cost)
            below.append(least)
        row = below
        table.append(row)
        costs.append(cost)

    pairs, end = [], len(slots)
    for i in range(len(air) - 1, -1, -1):
        above, row, cost = table[i], table[i + 1], costs[i]
        while end and row[end] != above[end - 1] + cost[end - 1] and row[end] == row[end - 1] + slot_cost:
            end -= 1
        if end and row[end] == above[end - 1] + cost[end - 1]:
            end -= 1
            pairs.append((i, end))
    return pairs[::-1]


def _least_costs(row: np.ndarray, costs: np.ndarray, left_over: np.ndarray, cfg: ReconConfig) -> np.ndarray:
    """``row`` of the table of least costs and those after it, one for each row of ``costs``.

    A row follows from the one above in three array operations: slots left
    over add the same amount each, so the best number of them is a running
    minimum once that amount is taken off.
    """
    cheapest = np.empty((len(costs) + 1, len(row)), np.int64)
    cheapest[0] = row
    for i, cost in enumerate(costs):
        reached = cheapest[i] + cfg.skip_airing_cost
        reached[1:] = np.minimum(reached[1:], cheapest[i, :-1] + cost)
        cheapest[i + 1] = np.minimum.accumulate(reached - left_over) + left_over
    return cheapest


def rank_pairs(air: np.ndarray, slots: np.ndarray, air_at: np.ndarray, slot_at: np.ndarray,
               cfg: ReconConfig = RECON) -> list[tuple[int, int]]:
    """Pair the k-th airing with the k-th slot, then let neighbours trade slots.

    ``air_at`` and ``slot_at`` are the places of the airings and slots in the
    whole day; only those next to each other there trade.  An airing wants to
    trade when its neighbour's slot is near and its own far, unless the
    neighbour has the better claim.  An airing that has just traded doesn't
    trade again, so of several in a row that want to, every other one does.
    """
    n = min(len(air), len(slots))
    taken = np.arange(n)
    if n > 1:
        air, slots = air[:n], slots[:n]
        own, wanted = _gaps(air[:-1], slots[:-1]), _gaps(air[:-1], slots[1:])
        kept, given = _gaps(air[1:], slots[1:]), _gaps(air[1:], slots[:-1])
        claim = (kept <= cfg.swap_next_max) & (kept < given) & (given > own)
        adjacent = (np.diff(air_at[:n]) == 1) & (np.diff(slot_at[:n]) == 1)
        wants = adjacent & (wanted <= cfg.swap_near) & (own > cfg.swap_first_far) & ~claim
        places = np.arange(n - 1)
        run_start = np.maximum.accumulate(np.where(wants, -1, places))
        trades = places[wants & ((places - run_start) % 2 == 1)]
        taken[trades], taken[trades + 1] = trades + 1, trades
    return list(enumerate(taken.tolist()))


def match_day(air_min: list, slot_min: list, air_code: list | None = None,
              slot_code: list | None = None, positional: bool = False,
              cfg: ReconConfig = RECON) -> tuple[list, list]:
    """Match one day's airings to its slots; both lists are in their day order.

    Returns (assign, method): for each airing the slot index or None, and
    'exact', 'aligned' / 'positional', 'nearest' or None.
    """
    air, slots = np.array(air_min, float), np.array(slot_min, float)
    assign: list = [None] * len(air)
    method: list = [None] * len(air)
    free = np.ones(len(slots), bool)

    def take(pairs, how: str) -> None:
        for i, j in pairs:
            assign[i], method[i], free[j] = int(j), how, False

    by_code: dict = defaultdict(lambda: ([], []))
    for side, codes in enumerate((air_code or [], slot_code or [])):
        for place, code in enumerate(codes):
            if code is not None:
                by_code[code][side].append(place)
    for airings, booked in by_code.values():
        take(zip(airings, booked), "exact")

    air_at = np.array([i for i, j in enumerate(assign) if j is None], int)
    slot_at = np.flatnonzero(free)
    rest = air[air_at], slots[slot_at]
    pairs = rank_pairs(*rest, air_at, slot_at, cfg) if positional else align(*rest, cfg)
    take([(air_at[i], slot_at[j]) for i, j in pairs], "positional" if positional else "aligned")

    timed, untimed = Backlog(), deque()
    for j in np.flatnonzero(free).tolist():
        if slot_min[j] is None:
            untimed.append(j)
        else:
            timed.add(slot_min[j], j)
    for i in air_at.tolist():
        if assign[i] is None and air_min[i] is not None and (timed or untimed):
            take([(i, timed.remove(timed.nearest(air_min[i])[0]) if timed else untimed.popleft())], "nearest")
    return assign, method


def _match_days(rows: pa.Table, starts: np.ndarray, exact: bool, positional: bool, cfg: ReconConfig) -> list[pa.RecordBatch]:
    """Match whole days, the first rows of which are at ``starts``; each day has its airings first.

    Partners are noted as places in ``rows``, so that ids, minutes and labels are looked up once for all days.
    """
    minutes, codes = rows["minute"].to_pylist(), rows["code"].to_pylist() if exact else None
    partner, method = np.full(len(rows), -1), [None] * len(rows)
    slots = np.add.reduceat(rows["kind"].to_numpy() == SLOT, starts, dtype=int)
    for start, end, n in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)], slots.tolist()):
        first = end - n
        if start == first or first == end:
            continue
        assign, how = match_day(minutes[start:first], minutes[first:end], codes and codes[start:first], codes and codes[first:end],
                                positional, cfg)
        for i, j in enumerate(assign):
            if j is not None:
                partner[start + i], partner[first + j] = first + j, start + i
                method[start + i] = method[first + j] = how[i]

    partners = pa.array(partner, mask=partner < 0)
    other = {name: rows[name].take(partners) for name in ("id", "minute", "label")}
    columns = {name: rows[name] for name in (*GROUP_KEYS, "kind", "id", "minute", "label")} | {
        "partner": other["id"], "method": pa.array(method, pa.string()), "gap": pc.abs(pc.subtract(rows["minute"], other["minute"])),
        "partner_minute": other["minute"], "partner_label": other["label"]}
    return pa.table({name: columns[name] for name in _OUT_COLS}).to_batches()


def _match_partition(batches: Iterator[pa.RecordBatch], exact: bool, positional: bool, cfg: ReconConfig) -> Iterator[pa.RecordBatch]:
    """Match sorted rows, keeping back the last day of a batch until the next one shows that it is complete."""
    kept: list[pa.RecordBatch] = []

    def matched(parts: list[pa.RecordBatch], starts: np.ndarray) -> list[pa.RecordBatch]:
        return _match_days(pa.Table.from_batches(parts).combine_chunks(), starts, exact, positional, cfg)

    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _starts(batch)
        if kept and any(kept[-1][k][-1] != batch[k][0] for k in GROUP_KEYS):
            yield from matched(kept, np.zeros(1, int))
            kept = []
        if len(starts) == 1:
            kept.append(batch)
            continue
        last = int(starts[-1])
        before = sum(b.num_rows for b in kept)
        yield from matched([*kept, batch.slice(0, last)], np.concatenate([[0], starts[1:-1] + before]))
        kept = [batch.slice(last)]
    if kept:
        yield from matched(kept, np.zeros(1, int))


def _starts(batch: pa.RecordBatch) -> np.ndarray:
    """The places of the first rows of each day in a sorted batch."""
    changes = np.zeros(batch.num_rows - 1, bool)
    for key in GROUP_KEYS:
        after, before = batch[key][1:], batch[key][:-1]
        changed = pc.coalesce(pc.not_equal(after, before), pc.xor(pc.is_null(after), pc.is_null(before)))
        changes |= changed.to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(changes) + 1])


def match_spots(events: DataFrame, exact: bool, positional: bool = False,
                cfg: ReconConfig = RECON) -> DataFrame:
    """Run the day matching over all groups of ``events``.

    ``events`` has client, channel_key, date, kind (0 airing, 1 slot), id,
    minute (broadcast minute, nullable), code (digits, nullable) and label
    (text carried along, such as the booked code).  The result has one row
    per input event: its partner id (the slot of an airing, the airing of a
    slot) or null, the method, the minute gap, and both sides' minutes and
    labels, so reports need no join back to the inputs.
    """
    ship_package(events.sparkSession)
    ordered = (
        events.select(*GROUP_KEYS, F.col("kind").cast("int"), F.col("id").cast("bigint"),
                      F.col("minute").cast("int"), F.col("code").cast("string"),
                      F.col("label").cast("string"))
        .repartition(*GROUP_KEYS)
        .sortWithinPartitions(*GROUP_KEYS, "kind", F.asc_nulls_last("minute"), "id")
    )
    return ordered.mapInArrow(
        lambda it: _match_partition(it, exact, positional, cfg), MATCH_SCHEMA
    )
