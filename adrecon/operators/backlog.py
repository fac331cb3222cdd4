"""Make-good settlement: airings without a slot against a backlog of missed slots.

Per client and channel, days are walked in date order.  Each unpaired airing
of a day, in airing order, looks for the backlog entry nearest in broadcast
minute (the earliest entered on ties): within ``make_good_near_minutes`` it is
a make-good ('Compensation'); farther, an airing between 07:00 and midnight
is a far make-good ('Compensation (loin)'); both consume the entry.  Anything
else, or an empty backlog, or an untimed airing, is an extra spot ('Passage
supplémentaire').  After the day's airings, the day's missed slots with a
known minute join the backlog.  Entries never expire.

The fold is sequential per (client, channel_key), so Spark hash-partitions
the events on that pair, sorts each partition by date and order, and streams
it through ``mapInPandas``.  Only the backlog itself is held in memory: an
index from minute to the entry numbers still waiting at that minute.
"""

from __future__ import annotations

import bisect
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.config import RECON, ReconConfig
from adrecon.session import ship_package

MAKE_GOOD = "Compensation"
MAKE_GOOD_FAR = "Compensation (loin)"
EXTRA = "Passage supplémentaire"

BACKLOG_SCHEMA = ("client string, channel_key string, date date, row_id bigint, comment string, "
                  "consumed_minute int, consumed_slot_id bigint, consumed_date date, air_minute int")


class Backlog:
    """Missed-slot minutes waiting for a make-good, nearest-first with FIFO ties."""

    def __init__(self) -> None:
        self._minutes: list[int] = []
        self._entries: dict[int, deque] = {}
        self._seq = 0

    def __bool__(self) -> bool:
        return bool(self._minutes)

    def add(self, minute: int, payload=None) -> None:
        """Enter a missed slot's minute; ``payload`` (such as the slot and its day) rides along."""
        q = self._entries.get(minute)
        if q is None:
            q = self._entries[minute] = deque()
            bisect.insort(self._minutes, minute)
        q.append((self._seq, payload))
        self._seq += 1

    def nearest(self, minute: int) -> tuple[int, int]:
        """(entry minute, distance) of the nearest entry, earliest entered on ties."""
        pos = bisect.bisect_left(self._minutes, minute)
        best = None
        for p in (pos - 1, pos):
            if 0 <= p < len(self._minutes):
                m = self._minutes[p]
                cand = (abs(m - minute), self._entries[m][0][0], m)
                if best is None or cand < best:
                    best = cand
        return best[2], best[0]

    def remove(self, minute: int):
        """Take out the earliest entry at ``minute``; returns its payload."""
        q = self._entries[minute]
        _, payload = q.popleft()
        if not q:
            del self._entries[minute]
            self._minutes.pop(bisect.bisect_left(self._minutes, minute))
        return payload


def settle_entry(backlog: Backlog, air_minute, cfg: ReconConfig = RECON) -> tuple[str, int | None, object]:
    """Label one unpaired airing; returns (comment, consumed minute, consumed entry's payload)."""
    if not backlog or air_minute is None:
        return EXTRA, None, None
    m, gap = backlog.nearest(air_minute)
    if gap <= cfg.make_good_near_minutes:
        return MAKE_GOOD, m, backlog.remove(m)
    if cfg.make_good_far_from <= air_minute < cfg.make_good_far_to:
        return MAKE_GOOD_FAR, m, backlog.remove(m)
    return EXTRA, None, None


def settle(backlog: Backlog, air_minute, cfg: ReconConfig = RECON) -> tuple[str, int | None]:
    """Label one unpaired airing against the backlog; returns (comment, consumed minute)."""
    comment, minute, _ = settle_entry(backlog, air_minute, cfg)
    return comment, minute


def _minute(v):
    return None if v is None or v != v else int(v)


def _settle_partition(batches: Iterator[pd.DataFrame], cfg: ReconConfig) -> Iterator[pd.DataFrame]:
    key = None
    backlog = Backlog()
    for pdf in batches:
        out = []
        clients = pdf["client"].tolist()
        channels = pdf["channel_key"].tolist()
        dates = pdf["date"].tolist()
        phases = pdf["phase"].tolist()
        ids = pdf["id"].tolist()
        minutes = pdf["minute"].tolist()
        for t in range(len(ids)):
            k = (clients[t], channels[t])
            if k != key:
                key, backlog = k, Backlog()
            minute = _minute(minutes[t])
            if phases[t] == 0:
                comment, consumed, entry = settle_entry(backlog, minute, cfg)
                slot, day = entry if entry else (None, None)
                out.append((clients[t], channels[t], dates[t], ids[t], comment, consumed, slot, day, minute))
            elif minute is not None:
                backlog.add(minute, (ids[t], dates[t]))
        if out:
            c, ch, d, rid, com, cons, slot, day, aired = (list(v) for v in zip(*out))
            yield pd.DataFrame({"client": c, "channel_key": ch, "date": d,
                                "row_id": pd.array(rid, dtype="Int64"), "comment": com,
                                "consumed_minute": pd.array(cons, dtype="Int64"),
                                "consumed_slot_id": pd.array(slot, dtype="Int64"), "consumed_date": day,
                                "air_minute": pd.array(aired, dtype="Int64")})


def settle_make_goods(unpaired_airings: DataFrame, missed_slots: DataFrame,
                      cfg: ReconConfig = RECON) -> DataFrame:
    """Label unpaired airings against the carried backlog of missed slots.

    ``unpaired_airings``: client, channel_key, date, row_id, air_minute.
    ``missed_slots``: client, channel_key, date, slot_id, plan_minute.
    Returns one row per unpaired airing: its minute and comment, and for a
    make-good the consumed minute, slot and day.
    """
    ship_package(unpaired_airings.sparkSession)
    airs = unpaired_airings.select("client", "channel_key", "date", F.lit(0).alias("phase"),
                                   F.col("row_id").alias("id"), F.col("air_minute").alias("minute"))
    slots = missed_slots.where(F.col("plan_minute").isNotNull()).select(
        "client", "channel_key", "date", F.lit(1).alias("phase"),
        F.col("slot_id").alias("id"), F.col("plan_minute").alias("minute"))
    events = (
        airs.unionByName(slots)
        .repartition("client", "channel_key")
        .sortWithinPartitions("client", "channel_key", "date", "phase", F.asc_nulls_last("minute"), "id")
    )
    return events.mapInPandas(lambda it: _settle_partition(it, cfg), BACKLOG_SCHEMA)
