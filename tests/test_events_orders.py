"""Purchases and their contacts, event properties, order totals, and overlapping visits."""

import datetime as dt
import random

import pytest

from marquee.functions.json_fields import read_properties
from marquee.operators.overlaps import daily_peaks
from marquee.plans import events, orders, weblog
from tests.oracle import assert_same_rows

CASES = [
    (events.run_purchase_attribution, events.PURCHASE_ATTRIBUTION_SQL),
    (orders.run_order_totals_report, orders.ORDER_TOTALS_REPORT_SQL),
    (orders.run_customer_trailing_spend, orders.CUSTOMER_TRAILING_SPEND_SQL),
]
DAY = dt.datetime(2024, 1, 5)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_attribution_with_one_dominant_user(spark):
    """Made-up events: most belong to one user, so their order is cut across partitions."""
    rnd = random.Random(4)
    rows = []
    for i in range(4000):
        user = 7 if rnd.random() < 0.9 else rnd.choice([1, 8, 9, None])
        kind = rnd.choice(["purchase"] * 6 + ["click", "view", "error"]) if i > 900 else "purchase"
        rows.append((rnd.randrange(3000), DAY + dt.timedelta(seconds=rnd.randrange(2000) + (i > 900) * 500), user, kind, float(i), None))
    rows += rows[1000:1100]
    table = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    want = []
    contacts = {}
    for e in rows:
        if e[3] in ("click", "view"):
            contacts.setdefault(e[2], set()).add((e[1], e[0], e[3]))
    for e in rows:
        if e[3] == "purchase" and e[2] is not None:
            at, number, kind = max((c for c in contacts.get(e[2], ()) if c[0] < e[1]), default=(None, None, None))
            want.append((e[0], e[2], e[1], e[4], number, kind, at))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in events.purchase_attribution(table).collect())


def test_order_totals_tell_missing_values_from_subtotals(spark):
    rows = [(1, 1, None, 1.005, DAY, "a"), (2, 1, "O", None, None, "a"), (3, 2, "O", 2.0, DAY, None)]
    table = spark.createDataFrame(
        rows, "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"
    )
    got = [r for r in orders.order_totals(table).collect() if not r.by_priority and not r.by_month]
    found = {(r.by_status, r.status): (r.orders, str(r.total)) for r in got}
    assert found == {(False, None): (3, "3.01"), (True, None): (1, "1.01"), (True, "O"): (2, "2.00")}


@pytest.mark.parametrize(
    "text,found",
    [
        (None, [(None, "missing")]),
        ("", [(None, "unreadable")]),
        ("[1]", [(None, "unreadable")]),
        (' {"a": 1} x', [(None, "unreadable")]),
        ('{"a": 1, "\\u0061": 2}', [(None, "unreadable")]),  # one key, written in two ways
        ('{"a": {"b": 1, "b": 2}}', [(None, "unreadable")]),
        ('{"a": NaN}', [(None, "unreadable")]),
        ("{'a': 1}", [(None, "unreadable")]),
        ('{"a": 01}', [(None, "unreadable")]),
        ('{"a": "\t"}', [(None, "unreadable")]),
        ("﻿{}", [(None, "unreadable")]),
        ('{"a":' * 200_000, [(None, "unreadable")]),
        (" {}\n", [(None, "empty")]),
        ('{"a": 1, "A": -0, "": 1.0, "e": 1e2}', [("a", "integer"), ("A", "integer"), ("", "number"), ("e", "number")]),
        ('{"t": true, "n": null, "o": {}, "l": [{}], "s": "\\n"}', [("t", "boolean"), ("n", "null"), ("o", "object"), ("l", "array"), ("s", "string")]),
        ('{"\\ud800": 1, "\\ud801": "\\udfff"}', [("�", "integer"), ("��", "string")]),
        ('{"big": ' + "9" * 5000 + "}", [("big", "integer")]),
    ],
)
def test_properties_are_read_strictly(text, found):
    assert [p[:2] for p in read_properties(text)] == found


def test_typed_events_and_their_report(spark):
    texts = ['{"k": 5, "s": "x"}', '{"k": 7.5}', '{"k": 99999999999999999999}', '{"k": "5", "b": false}', "{", None, '{"\\ud800": 1, "\\ud801": 2}']
    rows = [(i, DAY, 1, None if i % 2 else "t", 0.0, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    typed = {r.event_id: r for r in events.typed_events(table).collect()}
    assert typed[0].integers == {"k": 5} and typed[0].strings == {"s": "x"} and typed[1].numbers == {"k": 7.5}
    assert typed[2].integers == {} and typed[2].numbers == {"k": 1e20} and typed[3].booleans == {"b": False}
    report = {tuple(r) for r in events.property_report(events.typed_events(table)).collect()}
    assert ("t", "k", "integer", 2, 5.0, 1e20) in report and (None, None, "missing", 1, None, None) in report
    assert ("t", None, "unreadable", 1, None, None) in report


def _visit_log(spark, seconds):
    """Made-up lines of one host, so many seconds into the day."""
    lines = [f'h - - [{DAY + dt.timedelta(seconds=s):%d/%b/%Y:%H:%M:%S} +0000] "GET /{s} HTTP/1.1" 200 1' for s in seconds]
    return spark.createDataFrame([("f", v) for v in lines], "file_name string, value string")


def test_lines_a_whole_gap_apart_are_two_visits(spark):
    apart = weblog.visitor_sessions(_visit_log(spark, [0, 1800])).orderBy("visit_start").collect()
    assert [(r.hits, r.landing_endpoint) for r in apart] == [(1, "/0"), (1, "/1800")]
    assert weblog.visitor_sessions(_visit_log(spark, [0, 1799, 3598])).count() == 1


def test_daily_peaks_equal_a_count_at_every_start(spark):
    rnd = random.Random(5)
    spans = []
    for _ in range(300):
        start = DAY + dt.timedelta(minutes=rnd.randrange(12 * 1440))
        spans.append((start, start + dt.timedelta(minutes=rnd.choice([0, 0, 5, 200, 1500]))))
    spans += [(DAY + dt.timedelta(days=20), DAY + dt.timedelta(days=24, hours=1)), (DAY + dt.timedelta(days=30), DAY + dt.timedelta(days=31))]
    want = {}
    for number in range(40):
        first = DAY + dt.timedelta(days=number)
        last = first + dt.timedelta(days=1, microseconds=-1)
        here = [s for s in spans if s[0] <= last and s[1] >= first]
        if here:
            moments = sorted({max(first, s[0]) for s in here} | {first})
            open_at = {m: sum(a <= m <= b for a, b in here) for m in moments}
            peak = max(open_at.values())
            want[first.date()] = (len(here), peak, min(m for m in moments if open_at[m] == peak))
    got = daily_peaks(spark.createDataFrame(spans, "a timestamp, b timestamp"), "a", "b").collect()
    assert {r.day: tuple(r)[1:] for r in got} == want
    assert daily_peaks(spark.createDataFrame([], "a timestamp, b timestamp"), "a", "b").count() == 0
