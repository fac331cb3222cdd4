"""Delivery jobs against plain-Python walks of the finished reports."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adrecon.jobs import delivery as D
from adrecon.jobs import reconciliation as R
from adrecon.plans import conform

MADE_GOOD = ("Compensation", "Compensation (loin)")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def reports(spark, folder):
    return {"A": R.reconcile_aired_days(spark, folder).collect(), "B": R.reconcile_full_calendar(spark, folder).collect()}


def test_delivery_rates(spark, folder, reports):
    want = defaultdict(Counter)
    for layout, rows in reports.items():
        settled = {(r.client, r.slot_id) for r in R.make_good_lag(spark, folder, layout).collect()}
        for r in rows:
            if r.slot_id is not None:
                kind = ("on_time" if r.comment is None else "shifted" if r.row_id is not None
                        else "made_good" if (r.client, r.slot_id) in settled else "missed")
                want[layout, r.client, r.date.replace(day=1)][kind] += 1
    got = {(r.layout, r.client, r.month): r for r in D.delivery_rate_by_client(spark, folder).collect()}
    assert set(got) == set(want)
    for key, kinds in want.items():
        assert got[key].booked_slots == kinds.total()
        for kind in ("on_time", "shifted", "made_good", "missed"):
            assert got[key][f"{kind}_pct"] == pytest.approx(100 * kinds[kind] / kinds.total())


@pytest.fixture(scope="module")
def outcomes(spark, folder, reports):
    """(layout, client, slot) of every reported slot with its date and what became of it."""
    found = {}
    for layout, rows in reports.items():
        settled = {(r.client, r.slot_id) for r in R.make_good_lag(spark, folder, layout).collect()}
        for r in rows:
            if r.slot_id is not None:
                found[layout, r.client, r.slot_id] = r.date, ("on_time" if r.comment is None else "shifted" if r.row_id is not None
                                                              else "made_good" if (r.client, r.slot_id) in settled else "missed")
    return found


@pytest.fixture(scope="module")
def prices(spark, folder):
    return {r.slot_id: r for r in spark.read.parquet(f"{folder}/slot_prices.parquet").orderBy("slot_id", F.asc_nulls_first("net_price")).collect()}


def test_delivered_value(spark, folder, outcomes, prices):
    want = defaultdict(Counter)
    for (layout, client, slot), (date, kind) in outcomes.items():
        line = prices.get(slot)
        value, seconds = (line and line.net_price) or 0, (line and line.format_sec) or 0
        want[layout, client, date.replace(day=1)].update({
            "booked_value": value, f"{kind}_value": value, "booked_seconds": seconds, "missed_seconds": seconds * (kind == "missed"),
            "unpriced_slots": line is None or line.net_price is None})
    rows = D.delivered_value(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        sums = want[r.layout, r.client, r.month]
        names = [c for c in r.asDict() if c.endswith(("_value", "_seconds", "_slots"))]
        assert {c: r[c] for c in names} == {c: sums[c] for c in names}
        share = 100 * float((r.booked_value - r.missed_value) / r.booked_value) if r.booked_value else None
        assert r.delivered_pct == (None if share is None else pytest.approx(share))


def test_channel_claims(spark, folder, outcomes, prices):
    held = defaultdict(list)
    for (layout, _, slot), (_, kind) in outcomes.items():
        held[slot].append((layout, kind))
    want = {slot: "".join(sorted({layout for layout, _ in found})) for slot, found in held.items() if all(k == "missed" for _, k in found)}
    rows = D.channel_claims(spark, folder).collect()
    assert want and len(rows) == len(want) and {r.slot_id: r.missed_in for r in rows} == want
    plan = {r.slot_id: r for r in R.plan_conform(spark, folder).collect()}
    for r in rows:
        line, slot = prices.get(r.slot_id), plan[r.slot_id]
        assert (r.date, r.plan_code, r.plan_minute) == (slot.date, slot.plan_code, slot.plan_minute)
        assert (r.net_price, r.format_sec) == ((line.net_price, line.format_sec) if line else (None, None))


def test_campaign_audience(spark, folder, reports, prices):
    rating = {r.row_id: r.tm_pct for r in spark.read.parquet(f"{folder}/airing_log_b.parquet").collect()}
    want = defaultdict(lambda: defaultdict(float))
    for r in reports["B"]:
        if r.row_id is None or r.client is None or r.channel_key is None:
            continue
        sums, points, line = want[r.client, r.channel_key, r.date.replace(day=1)], rating[r.row_id], prices.get(r.slot_id)
        sums["spots"] += 1
        if points is None or points != points:
            continue
        sums["rated_spots"] += 1
        sums["rating_points"] += points
        sums["unbooked_points"] += points * (r.slot_id is None)
        if line and line.net_price is not None:
            sums["cost"] += float(line.net_price)
            sums["paid"] += points
    rows = D.campaign_audience(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        sums = want[r.client, r.channel_key, r.month]
        assert {c: float(r[c]) for c in r.asDict() if c in ("spots", "rated_spots", "rating_points", "unbooked_points", "cost")} == pytest.approx(
            {c: sums[c] for c in ("spots", "rated_spots", "rating_points", "unbooked_points", "cost")})
        assert r.cost_per_point == (pytest.approx(sums["cost"] / sums["paid"]) if sums["paid"] else None)


def test_delivery_summary_counts_every_comment(spark, folder, reports):
    got = R.client_delivery_summary(spark, folder).collect()
    comments = Counter(r.comment for r in reports["B"])
    assert sum(r.shifted for r in got) == comments["Décalage"]
    assert sum(r.not_aired for r in got) == comments["Non diffusé"]
    assert sum(r.make_good + r.make_good_far for r in got) == sum(comments[c] for c in MADE_GOOD)
    assert sum(r.extra for r in got) == comments["Passage supplémentaire"]


def test_every_slot_is_reported_or_has_a_reason(spark, folder, reports):
    reported = {r.slot_id for r in reports["A"] if r.slot_id is not None}
    plan = {r.slot_id: r for r in R.plan_conform(spark, folder).collect()}
    rest = {r.slot_id: r for r in D.unreported_slots(spark, folder).collect()}
    assert set(plan) == reported | set(rest) and not reported & set(rest)
    clients = defaultdict(set)
    for r in R.brand_resolution(spark, folder).collect():
        clients[r.plan_key].add(r.client)
    aired = {(r.client, r.channel_key) for r in R.airing_conform_a(spark, folder).select("client", "channel_key").collect()}
    first, last = next((r.date_min, r.date_max) for r in R.airing_window(spark, folder).collect() if r.layout == "A")
    for slot, r in rest.items():
        brand = clients[plan[slot].brand_key]
        want = ("outside_window" if not first <= r.date <= last else "brand_not_aired" if not brand
                else "channel_not_aired" if not any((c, r.channel_key) in aired for c in brand) else "day_not_aired")
        assert r.reason == want


def test_disputed_slots(spark, folder, reports):
    seen = {}
    for layout, rows in reports.items():
        seen[layout] = defaultdict(list)
        for r in rows:
            if r.slot_id is not None:
                seen[layout][r.slot_id].append(r)
    want = set()
    for slot in set(seen["A"]) & set(seen["B"]):
        spots = {k: [r for r in seen[k][slot] if r.row_id is not None] for k in "AB"}
        if bool(spots["A"]) != bool(spots["B"]):
            log = "A" if spots["A"] else "B"
            r = min(spots[log], key=lambda r: r.row_id)
            want.add((slot, log, r.row_id, r.client, r.date, r.channel_key, r.air_minute, r.plan_code, r.comment))
    assert {tuple(r) for r in D.disputed_slots(spark, folder).collect()} == want


def test_restatements(spark, folder):
    sent_on = spark.read.parquet(f"{folder}/airing_log_a.parquet").agg(F.max("datep")).first()[0]
    log, plan = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("airing_log_a", "plan_cells"))
    entries = []
    for rows in (log.where(F.to_date("received_at") <= F.lit(sent_on)), log):
        report = R.Reconciliation(spark, rows, plan, "A", sent_on - dt.timedelta(days=1)).report.collect()
        entries.append({(r.client, "not_aired" if r.row_id is None else "airing", r.row_id or r.slot_id):
                        (r.plan_code, r.comment) for r in report})
    sent, current = entries
    want = {k: "added" if k not in sent else "removed" if k not in current else "changed"
            for k in set(sent) | set(current) if sent.get(k) != current.get(k)}
    got = D.report_restatements(spark, folder).collect()
    assert {(r.client, r.kind, r.entry_id): r.change for r in got} == want and len(got) == len(want)
    assert D.report_restatements(spark, folder, dt.date(2100, 1, 1)).count() == 0


def test_client_summary_counts_every_outcome_of_the_report(spark, folder, reports):
    columns = {"Décalage": "shifted", "Non diffusé": "not_aired", "Compensation": "make_good",
               "Compensation (loin)": "make_good_far", "Passage supplémentaire": "extra"}
    want = Counter()
    for r in reports["B"]:
        outcome = columns.get(r["comment"]) or ("on_time" if r["slot_id"] is not None else None)
        if outcome:
            want[r["client"], r["channel_key"], r["date"].replace(day=1), outcome] += 1
    rows = R.client_delivery_summary(spark, folder).collect()
    got = Counter({(r["client"], r["channel_key"], r["month"], c): r[c] for r in rows for c in ("on_time", *columns.values()) if r[c]})
    assert want and got == want


def test_restatements_conform_the_log_and_check_the_plan_once(spark, scratch_dir, monkeypatch):
    """Made up: the spot that took the slot of 5 March arrives after the report of 7 March was sent."""
    log = [(1, "2026-03-05 23:00:00", "2026-03-05", "2M", "09:00:00", "Acme"), (2, "2026-03-09 08:00:00", "2026-03-05", "2M", "20:31:00", "Acme"),
           (3, "2026-03-07 23:00:00", "2026-03-07", "2M", "20:31:00", "Acme")]
    plan = [(11, "w", "Acme 2M", 2, "05/03/2026", "0900"), (12, "w", "Acme 2M", 3, "05/03/2026", "2030")]
    spark.createDataFrame(log, "row_id long, received_at string, datep string, supportp string, heurep string, marque string").withColumns(
        {"received_at": F.col("received_at").cast("timestamp_ntz"), "datep": F.col("datep").cast("date")}).write.parquet(f"{scratch_dir}/airing_log_a.parquet")
    spark.createDataFrame(plan, "slot_id long, workbook string, sheet_name string, row_no int, date_raw string, plan_code string").write.parquet(
        f"{scratch_dir}/plan_cells.parquet")
    calls = []
    for name in ("conform_airings_a", "check_plan"):
        monkeypatch.setattr(conform, name, lambda *a, f=getattr(conform, name), name=name, **kw: calls.append(name) or f(*a, **kw))
    got = D.report_restatements(spark, scratch_dir).select("kind", "entry_id", "change").collect()
    assert sorted(map(tuple, got)) == [("airing", 2, "added"), ("not_aired", 12, "removed")]
    assert sorted(calls) == ["check_plan", "conform_airings_a"]
