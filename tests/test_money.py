"""Payments and revenue compared with plain-Python versions over the decoded messages."""

from collections import defaultdict

import pytest

from queuestream.plans import reports
from queuestream.sources.tables import table

from compare import norm
from test_bruteforce import Model


@pytest.fixture(scope="module", params=["small_tables", "odd_tables"])
def case(spark, request):
    tables = request.getfixturevalue(request.param)
    return tables, sorted(Model(spark, tables).events, key=lambda e: e["seq"])


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def test_payment_reconciliation(spark, case):
    tables, events = case
    sides = defaultdict(lambda: ([], []))
    for e in events:
        kind, _, step = (e["type"] or "").partition("-")
        if kind in ("deposit", "withdrawal") and step in ("requested", "completed", "failed"):
            key = (kind, e["traceid"], None if e["traceid"] is not None else e["seq"])
            sides[key][step != "requested"].append((e, step))
    expected = []
    for (kind, trace, _), (asked, done) in sides.items():
        for i in range(max(len(asked), len(done))):
            (r, _), (o, step) = (side[i] if i < len(side) else (None, None) for side in (asked, done))
            both = r is not None and o is not None
            timed = both and r["event_ts"] is not None and o["event_ts"] is not None
            expected.append((
                kind, trace, r and r["seq"], o and o["seq"], step if both else "open" if o is None else "unrequested",
                r and r["base"], o and o["base"],
                (o["event_ts"] - r["event_ts"]).total_seconds() if timed else None,
            ))
    assert rows(reports.payment_reconciliation(spark, tables)) == sorted((tuple(map(norm, r)) for r in expected), key=repr)


def test_betting_revenue_daily(spark, case):
    tables, events = case
    kinds = {r["type"]: r for r in table(spark, tables, "event_types").collect()}
    brands = {r.customerid: r.brand for r in table(spark, tables, "customer_accounts").collect()}
    groups = defaultdict(lambda: [0, 0, set(), 0])
    for e in events:
        kind = kinds.get(e["type"])
        if e["event_ts"] is None or (kind is not None and kind["category"] != "wager"):
            continue
        group = groups[e["event_ts"].date(), brands.get(e["customer"])]
        if kind is None:
            group[3] += 1
            continue
        if kind["amount_sign"]:
            group[kind["amount_sign"] == 1] += e["base"] or 0
        group[2] |= {e["customer"]} - {None}
    expected = [(*key, s, r, s - r, len(c), n) for key, (s, r, c, n) in groups.items()]
    assert rows(reports.betting_revenue_daily(spark, tables)) == sorted((tuple(map(norm, r)) for r in expected), key=repr)
