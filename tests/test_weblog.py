import math

import pytest
from pyspark.sql import functions as F

from marquee.functions.access_log import parse_access_log
from marquee.plans import weblog
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (weblog.run_parse_access_log, weblog.PARSE_ACCESS_LOG_SQL),
    (weblog.run_access_log_parse_quality, weblog.ACCESS_LOG_PARSE_QUALITY_SQL),
    (weblog.run_endpoint_sliding_counts, weblog.ENDPOINT_SLIDING_COUNTS_SQL),
    (weblog.run_hourly_endpoint_hits, weblog.HOURLY_ENDPOINT_HITS_SQL),
    (weblog.run_top_endpoints_per_window, weblog.TOP_ENDPOINTS_PER_WINDOW_SQL),
    (weblog.run_endpoint_status_counts, weblog.ENDPOINT_STATUS_COUNTS_SQL),
    (weblog.run_error_rate_by_hour, weblog.ERROR_RATE_BY_HOUR_SQL),
    (weblog.run_top_hosts, weblog.TOP_HOSTS_SQL),
    (weblog.run_bytes_by_endpoint, weblog.BYTES_BY_ENDPOINT_SQL),
    (weblog.run_late_line_report, weblog.LATE_LINE_REPORT_SQL),
    (weblog.run_duplicate_log_lines, weblog.DUPLICATE_LOG_LINES_SQL),
    (weblog.run_daily_unique_hosts, weblog.DAILY_UNIQUE_HOSTS_SQL),
    (weblog.run_visitor_sessions, weblog.VISITOR_SESSIONS_SQL),
    (weblog.run_peak_open_visits, weblog.PEAK_OPEN_VISITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


# Made-up log lines covering each parsing case.
LINES = [
    '10.0.0.1 - - [05/Jan/2024:10:00:05 -0500] "GET /a HTTP/1.1" 200 512',
    '10.0.0.1 - - [05/Jan/2024:10:00:05 +0000] "GET /a HTTP/1.1" 200 512',
    'localhost - - [05/Jan/2024:10:00:05 -0500] "GET /a HTTP/1.1" 200 512',
    '10.0.0.1 - - [05/Jan/2024:10:00:05 -0500] "GET /a HTTP/1.1" 304 -',
    '10.0.0.1 - - [05/Jan/2024:10:00:05 -0500] "GET /a" 200 512',
    '10.0.0.1 - - [05/Jan/2024:10:00:05 -0500] "GET /a b HTTP/1.1" 200 512',
    '10.0.0.1 - - [05/Jan/2024:10:00:05 -0500] "GET /a HTTP/1.1" 200 512 "http://r.example/" "Agent/1.0"',
    "junk",
]


def test_parse_cases(spark):
    df = spark.createDataFrame([("f", v) for v in LINES], "file_name string, value string")
    rows = parse_access_log(df).collect()
    first = rows[0]
    assert (first.host, first.method, first.endpoint, first.protocol, first.status, first.content_size) == (
        "10.0.0.1", "GET", "/a", "HTTP/1.1", 200, 512,
    )
    assert first.event_time.isoformat() == "2024-01-05T15:00:05"
    assert rows[1].event_time.isoformat() == "2024-01-05T10:00:05"
    assert rows[2].host == "localhost"
    assert rows[3].content_size is None and rows[3].status == 304
    assert (rows[4].endpoint, rows[4].protocol) == ("/a", "")
    assert (rows[5].method, rows[5].endpoint, rows[5].protocol) == ("", "", "")
    assert rows[6].content_size is None and rows[6].endpoint == "/a"
    junk = rows[7]
    assert (junk.host, junk.endpoint, junk.status, junk.content_size, junk.event_time) == ("", "", None, None, None)


def test_sliding_window_membership(spark):
    lines = [
        '1.1.1.1 - - [05/Jan/2024:10:00:05 +0000] "GET /x HTTP/1.1" 200 1',
        '1.1.1.1 - - [05/Jan/2024:10:00:10 +0000] "GET /y HTTP/1.1" 200 1',
    ]
    df = spark.createDataFrame([("f", v) for v in lines], "file_name string, value string")
    out = weblog.endpoint_sliding_counts(df).collect()
    starts = {(r.endpoint, r.window_start.strftime("%H:%M:%S")) for r in out}
    assert starts == {
        ("/x", "09:59:40"), ("/x", "09:59:50"), ("/x", "10:00:00"),
        ("/y", "09:59:50"), ("/y", "10:00:00"), ("/y", "10:00:10"),
    }


def _exact(folder, sql):
    cols, rows = duckdb_rows(folder, sql)
    return {r[0]: r[1:] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_hosts_estimate(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = _exact(
        folder,
        f"SELECT endpoint, COUNT(DISTINCT host), COUNT(*) FROM ({weblog.PARSED_LOG_SQL}) p GROUP BY endpoint",
    )
    got = weblog.run_distinct_hosts_per_endpoint_approx(spark, folder).collect()
    assert {r.endpoint for r in got} == set(exact)
    close = sum(abs(r.hosts_estimate - exact[r.endpoint][0]) <= 0.05 * exact[r.endpoint][0] for r in got)
    assert close >= 0.95 * len(got)
    assert all(r.hosts_estimate >= 1 and r.lines == exact[r.endpoint][1] for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_content_size_quantiles(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    _, rows = duckdb_rows(
        folder,
        f"SELECT endpoint, list(content_size ORDER BY content_size) FROM ({weblog.PARSED_LOG_SQL}) p "
        "WHERE content_size IS NOT NULL GROUP BY endpoint",
    )
    sizes = {r[0]: r[1] for r in rows}
    got = weblog.run_content_size_quantiles_approx(spark, folder).collect()
    assert {r.endpoint for r in got} == set(sizes)
    for r in got:
        values = sizes[r.endpoint]
        n = len(values)
        assert r.sized_lines == n and r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = _exact(folder, f"SELECT endpoint, COUNT(*) FROM ({weblog.PARSED_LOG_SQL}) p GROUP BY endpoint")
    n = sum(v[0] for v in exact.values())
    got = {r.endpoint: r.hits_estimate for r in weblog.run_heavy_hitter_endpoints_approx(spark, folder).collect()}
    for e, (hits,) in exact.items():
        if hits >= 0.01 * n:
            assert e in got
        if hits < 0.009 * n:
            assert e not in got
    for e, est in got.items():
        assert abs(est - exact[e][0]) <= 0.001 * n
