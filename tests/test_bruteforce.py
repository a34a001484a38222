"""Reports compared with plain-Python versions computed from the decoded messages.

Decoding itself is checked case by case in test_envelope; here the decoded rows
are collected once and every report is recomputed row by row in Python.
"""

import contextlib
import datetime as dt
import io
import math
import re
from collections import Counter, defaultdict

import pytest

from queuestream.operators.messages import decoded
from queuestream.plans import reports
from queuestream.sources.tables import table

from compare import norm

ISO = re.compile(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})", re.ASCII)
PAD = re.compile(r"^\s+|\s+$", re.ASCII)


def parse(text):
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = (m.group(2) or "")[:6].ljust(6, "0")
    at = base + dt.timedelta(microseconds=int(frac))
    if m.group(3) != "Z":
        sign = 1 if m.group(3)[0] == "+" else -1
        at -= sign * dt.timedelta(hours=int(m.group(3)[1:3]), minutes=int(m.group(3)[4:6]))
    return at


def customer(c):
    return None if c is None else PAD.sub("", c).upper()


def micros(delta):
    return delta // dt.timedelta(microseconds=1)


class Model:
    def __init__(self, spark, tables):
        log = table(spark, tables, "queue_log")
        rows = decoded(log).collect()
        self.messages = []
        for r in rows:
            m = r.asDict()
            tx = m["Transaction"]
            m["base"] = tx["BaseAmount"] if tx is not None else None
            m["cust_amount"] = tx["CustomerAmount"] if tx is not None else None
            m["date"] = tx["Date"] if tx is not None else None
            m["customer"] = customer(m["customerid"])
            m["event_ts"] = parse(m["time"])
            self.messages.append(m)
        self.valid = [m for m in self.messages if not m["is_corrupt"]]
        first = {}
        for m in self.valid:
            if m["id"] is not None and (m["id"] not in first or m["seq"] < first[m["id"]]["seq"]):
                first[m["id"]] = m
        self.events = list(first.values()) + [m for m in self.valid if m["id"] is None]
        self.accounts = {a["customerid"]: a.asDict() for a in table(spark, tables, "customer_accounts").collect()}
        self.types = {t["type"]: t.asDict() for t in table(spark, tables, "event_types").collect()}


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_tables, odd_tables):
    tables = small_tables if request.param == "small" else odd_tables
    return tables, Model(spark, tables)


def rows_of(df, cols=None):
    with contextlib.redirect_stdout(io.StringIO()):
        got = df.collect()
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in got), key=repr)


def expect(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def test_corrupt_rate_by_queue(spark, case):
    tables, m = case
    per = defaultdict(lambda: [0, 0])
    for x in m.messages:
        per[x["queue"]][0] += 1
        per[x["queue"]][1] += x["is_corrupt"]
    want = [(q, n, c, c / n) for q, (n, c) in per.items()]
    assert rows_of(reports.corrupt_rate_by_queue(spark, tables)) == expect(want)


def test_customer_enrichment_and_unknown_customers(spark, case):
    tables, m = case
    want = []
    for x in m.valid:
        a = m.accounts.get(x["customer"]) or {}
        want.append((x["seq"], x["customer"], x["type"], x["base"], a.get("brand"), a.get("country"),
                     a.get("currency"), a.get("status")))
    assert rows_of(reports.customer_enrichment(spark, tables)) == expect(want)
    unknown = defaultdict(list)
    for x in m.valid:
        if x["customer"] and x["customer"] not in m.accounts:
            unknown[x["customer"]].append(x["enqueued_at"])
    want = [(c, len(v), min(v), max(v)) for c, v in unknown.items()]
    assert rows_of(reports.unknown_customers(spark, tables)) == expect(want)


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


def test_customer_amount_totals(spark, case):
    tables, m = case
    per = defaultdict(list)
    for e in m.events:
        if e["customer"] is not None:
            per[e["customer"]].append(e)
    want = []
    for c, es in per.items():
        ts = [e["event_ts"] for e in es if e["event_ts"] is not None]
        want.append((c, len(es), _sum(e["base"] for e in es), _sum(e["cust_amount"] for e in es),
                     min(ts) if ts else None, max(ts) if ts else None))
    assert rows_of(reports.customer_amount_totals(spark, tables)) == expect(want)


def test_daily_type_totals(spark, case):
    tables, m = case
    per = defaultdict(list)
    for e in m.events:
        if e["event_ts"] is not None:
            per[(e["event_ts"].date(), e["type"])].append(e["base"])
    want = [(d, t, len(v), _sum(v)) for (d, t), v in per.items()]
    assert rows_of(reports.daily_type_totals(spark, tables)) == expect(want)


def test_balance_effect_by_customer(spark, case):
    tables, m = case
    per = defaultdict(lambda: [0, 0, 0])
    for e in m.events:
        if e["customer"] is None:
            continue
        row = per[e["customer"]]
        row[1] += 1
        kind = m.types.get(e["type"]) if e["type"] is not None else None
        if kind is None:
            row[2] += 1
        elif e["base"] is not None:
            row[0] += kind["amount_sign"] * e["base"]
    want = [(c, *v) for c, v in per.items()]
    assert rows_of(reports.balance_effect_by_customer(spark, tables)) == expect(want)


def test_top_customers_daily(spark, case):
    tables, m = case
    stakes = defaultdict(int)
    for e in m.events:
        if e["type"] == "wager-placed" and e["customer"] is not None and e["base"] is not None and e["event_ts"]:
            stakes[(e["event_ts"].date(), e["customer"])] += e["base"]
    by_day = defaultdict(list)
    for (d, c), s in stakes.items():
        by_day[d].append((-s, c.encode()))
    want = []
    for d, items in by_day.items():
        for rank, (neg, c) in enumerate(sorted(items)[:3], start=1):
            want.append((d, rank, c.decode(), -neg))
    assert rows_of(reports.top_customers_daily(spark, tables)) == expect(want)


def test_heavy_customers_and_variants(spark, case):
    tables, m = case
    total = len(m.valid)
    counts = Counter(x["customer"] for x in m.valid if x["customer"] is not None)
    want = [(c, n, n / total) for c, n in counts.items() if n >= 0.01 * total]
    assert rows_of(reports.heavy_customers(spark, tables)) == expect(want)
    spellings = defaultdict(Counter)
    for x in m.valid:
        if x["customerid"] is not None:
            spellings[x["customer"]][x["customerid"]] += 1
    want = [(c, s, n) for c, sp in spellings.items() if len(sp) >= 2 for s, n in sp.items()]
    assert rows_of(reports.customer_id_variants(spark, tables)) == expect(want)


def test_sequences_and_transitions(spark, case):
    tables, m = case
    per = defaultdict(list)
    for e in m.events:
        if e["customer"] is not None and e["event_ts"] is not None:
            per[e["customer"]].append((e["event_ts"], e["seq"], e["type"]))
    seqs = {c: [t for _, _, t in sorted(v, key=lambda x: (x[0], x[1]))] for c, v in per.items()}
    want = [(c, len(ts), tuple(ts)) for c, ts in seqs.items()]
    assert rows_of(reports.customer_event_sequence(spark, tables)) == expect(want)
    pairs, customers = Counter(), defaultdict(set)
    for c, ts in seqs.items():
        for a, b in zip(ts, ts[1:]):
            pairs[(a, b)] += 1
            customers[(a, b)].add(c)
    want = [(a, b, n, len(customers[(a, b)])) for (a, b), n in pairs.items()]
    assert rows_of(reports.type_transition_counts(spark, tables)) == expect(want)


def test_account_checks(spark, case):
    tables, m = case
    want = []
    for e in m.events:
        a = m.accounts.get(e["customer"]) if e["customer"] is not None else None
        if e["type"] != "wager-placed" or a is None:
            continue
        late = a["status"] == "closed" and e["event_ts"] is not None and a["closed_at"] is not None \
            and e["event_ts"] > a["closed_at"]
        if a["status"] in ("self-excluded", "suspended") or late:
            want.append((e["seq"], e["customer"], a["status"], e["event_ts"], e["base"]))
    assert rows_of(reports.restricted_account_wagers(spark, tables)) == expect(want)
    want = []
    for x in m.valid:
        a = m.accounts.get(x["customer"]) if x["customer"] is not None else None
        if a is not None and x["event_ts"] is not None and x["event_ts"] < a["opened_at"]:
            want.append((x["seq"], x["customer"], x["event_ts"], a["opened_at"],
                         micros(a["opened_at"] - x["event_ts"]) / 1_000_000))
    assert rows_of(reports.events_before_account_opened(spark, tables)) == expect(want)


def test_traces(spark, case):
    tables, m = case
    per = defaultdict(list)
    for e in m.events:
        if e["traceid"] is not None:
            per[e["traceid"]].append(e)
    want = []
    for t, es in per.items():
        ts = [e["event_ts"] for e in es if e["event_ts"] is not None]
        want.append((t, len(es), len({e["type"] for e in es if e["type"] is not None}),
                     len({e["customer"] for e in es if e["customer"] is not None}),
                     min(ts) if ts else None, max(ts) if ts else None))
    assert rows_of(reports.trace_summary(spark, tables)) == expect(want)
    settled = defaultdict(list)
    for e in m.events:
        if e["type"] == "wager-settled" and e["traceid"] is not None and e["event_ts"] is not None:
            settled[e["traceid"]].append(e["event_ts"])
    want = [(e["seq"], e["traceid"], e["event_ts"]) for e in m.events if e["type"] == "wager-settled-reversal"
            and not (e["traceid"] is not None and e["event_ts"] is not None
                     and any(s <= e["event_ts"] for s in settled.get(e["traceid"], [])))]
    assert rows_of(reports.orphan_reversals(spark, tables)) == expect(want)


def test_repeated_ids_and_value_mix(spark, case):
    tables, m = case
    per = defaultdict(list)
    for x in m.valid:
        if x["id"] is not None:
            per[x["id"]].append(x)
    want = [(i, len(v), len({x["queue"] for x in v}), len({x["body"] for x in v}), min(x["seq"] for x in v))
            for i, v in per.items() if len(v) > 1]
    assert rows_of(reports.repeated_ids(spark, tables)) == expect(want)
    mix = Counter((x["specversion"], x["datacontenttype"]) for x in m.valid)
    assert rows_of(reports.schema_value_mix(spark, tables)) == expect([(a, b, n) for (a, b), n in mix.items()])


def _latencies(m):
    return [(x, micros(x["enqueued_at"] - x["event_ts"]) / 1000.0) for x in m.valid if x["event_ts"] is not None]


def _rank_value(values, num, den):
    values = sorted(values)
    return values[math.ceil(len(values) * num / den) - 1]


def test_latency_reports(spark, case):
    tables, m = case
    lat = _latencies(m)
    want = [(x["seq"], x["queue"], x["type"], x["event_ts"], x["enqueued_at"], ms / 1000.0)
            for x, ms in lat if ms / 1000.0 > 3600]
    assert rows_of(reports.late_arrivals(spark, tables)) == expect(want)
    per = defaultdict(list)
    for x, ms in lat:
        per[x["queue"]].append(ms)
    want = [(q, len(v), min(v), _rank_value(v, 50, 100), _rank_value(v, 99, 100), max(v), sum(1 for a in v if a < 0))
            for q, v in per.items()]
    assert rows_of(reports.delivery_latency_by_queue(spark, tables)) == expect(want)
    groups = defaultdict(list)
    for x, ms in lat:
        groups[(x["queue"], x["enqueued_at"].hour)].append((x, ms))
    want = []
    for (q, h), items in groups.items():
        med = _rank_value([ms for _, ms in items], 1, 2)
        mad = _rank_value([abs(ms - med) for _, ms in items], 1, 2)
        want += [(x["seq"], q, h, ms, med, mad) for x, ms in items if ms > med + 10 * max(mad, 1.0)]
    assert rows_of(reports.latency_anomalies(spark, tables)) == expect(want)


def test_event_time_parse(spark, case):
    tables, m = case
    want = [(x["seq"], x["event_ts"], parse(x["date"])) for x in m.valid]
    assert rows_of(reports.event_time_parse(spark, tables)) == expect(want)


def test_customer_clusters_cover_every_customer_once(spark, case):
    tables, m = case
    rows = reports.customer_clusters(spark, tables, k=4).collect()
    active = {x["customer"] for x in m.valid if x["customer"] is not None}
    assert sorted(r["customer"] for r in rows) == sorted(active)
    assert {r["cluster"] for r in rows} <= set(range(4))
    counts = Counter(x["customer"] for x in m.valid if x["customer"] is not None)
    assert all(r["n_messages"] == counts[r["customer"]] for r in rows)


def test_volume_forecast_covers_the_next_day(spark, case):
    tables, m = case
    rows = reports.volume_forecast(spark, tables).collect()
    queues = {x["queue"] for x in m.messages}
    assert len(rows) == 24 * len(queues)
    last_day = max(x["enqueued_at"] for x in m.messages).date()
    assert {r["hour"].date() for r in rows} == {last_day + dt.timedelta(days=1)}
    assert all(0 <= r["low"] <= r["forecast"] <= r["high"] for r in rows)
