"""Log monitoring streams against plain computations, whatever the batches."""

import datetime as dt
import os
import random

import pytest

from marquee.streaming import log_monitor

START = dt.datetime(2026, 3, 2)


def line(second, host="h", status=200, path="/x", size=10):
    """A made-up access-log line ``second`` seconds after the start, and the file it is shipped in."""
    at = START + dt.timedelta(seconds=second)
    name = f"web/access-{at:%Y-%m-%d-%H}.log"
    return name, f'{host} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" {status} {size}'


def busy_log():
    """Made-up lines of a few pages and hosts over six hours; some are shipped again an hour later."""
    rnd = random.Random(7)
    lines = []
    for _ in range(700):
        second = rnd.randrange(0, 6 * 3600, 30)
        name, value = line(second, rnd.choice("abc"), rnd.choice([200, 304, 404, 500, 503]), rnd.choice(["/x", "/x?q=1", "/X", "/y/"]), second)
        lines.append((second, name, value))
        if rnd.random() < 0.2:
            lines.append((second, line(second + 3600)[0], value))
    return lines


def run_in_batches(spark, scratch, job, lines, batches, **options):
    """Land ``lines`` in so many parts of the order of their files, and run the job after each."""
    base = os.path.join(scratch, f"{job.__name__}-{batches}")
    lines = sorted(lines, key=lambda r: r[1])
    for i in range(batches):
        part = [r[1:] for r in lines[i * len(lines) // batches : (i + 1) * len(lines) // batches]]
        spark.createDataFrame(part, "file_name string, value string").coalesce(1).write.mode("append").parquet(f"{base}/landing")
        result = job(spark, f"{base}/landing", output=f"{base}/table", checkpoint=f"{base}/state", **options)
    return result, f"{base}/state"


def seconds(instant):
    return instant and int((instant - START).total_seconds())


def fields(value):
    return value.split()[0], int(value.split('" ')[1].split()[0]), value.split()[6].split("?")[0]


@pytest.mark.parametrize("batches", [1, 4])
def test_recoveries_equal_a_plain_search(spark, scratch, batches):
    lines, want = busy_log(), {}
    seen = [(t, *fields(v)[1:]) for t, _, v in lines]
    for t, status, page in seen:
        if status >= 500:
            later = [u for u, s, p in seen if p == page and s < 400 and t < u <= t + 600]
            want[page, t] = (want.get((page, t), (0,))[0] + 1, min(later, default=None))
    got, _ = run_in_batches(spark, scratch, log_monitor.stream_page_recoveries, lines, batches, wait=600)
    rows = got.collect()
    assert {(r.page, seconds(r.failed_at)): (r.errors, seconds(r.recovered_at)) for r in rows} == want
    assert all(r.seconds == (r.recovered_at and (r.recovered_at - r.failed_at).seconds) for r in rows)


@pytest.mark.parametrize("batches", [1, 4])
def test_alerts_equal_a_plain_search(spark, scratch, batches):
    by_host, want = {}, set()
    for t, value in {(t, v) for t, _, v in busy_log()}:
        host, status, _ = fields(value)
        by_host.setdefault(host, []).append((t, status >= 400))
    for host, events in by_host.items():
        run = []
        for t, failing in [*sorted(events), (None, False)]:
            if failing:
                run.append(t)
            elif len(run) >= 3:
                want.add((host, run[0], run[2]))
            if not failing:
                run = []
    got, _ = run_in_batches(spark, scratch, log_monitor.stream_failing_hosts, busy_log(), batches)
    rows = [(r.host, seconds(r.first_failed_at), seconds(r.alerted_at)) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_an_alert_is_withdrawn_when_a_late_line_splits_its_run(spark, scratch):
    failing = [(t, *line(t, status=500)) for t in (10, 20, 30)]
    late = (25, "web/access-2026-03-02-05.log", line(25)[1])  # shipped five hours later
    landing = failing + [late]
    first, _ = run_in_batches(spark, os.path.join(scratch, "a"), log_monitor.stream_failing_hosts, failing, 1)
    assert [seconds(r.alerted_at) for r in first.collect()] == [30]
    both, _ = run_in_batches(spark, os.path.join(scratch, "b"), log_monitor.stream_failing_hosts, landing, 2)
    assert both.count() == 0


@pytest.mark.parametrize("batches", [1, 3])
def test_daily_traffic_counts_copies_once(spark, scratch, batches):
    lines = busy_log() + [(90_000, *line(90_000, size="-"))]
    distinct = {v for _, _, v in lines if "02/Mar" in v}
    got, _ = run_in_batches(spark, scratch, log_monitor.stream_daily_traffic, lines, batches)
    first, second = got.orderBy("day").collect()
    size = sum(int(v.split()[-1]) for v in distinct)
    assert tuple(first)[1:] == (len(distinct), len(distinct), size, len(lines) - 1 - len(distinct))
    assert tuple(second) == (dt.date(2026, 3, 3), 1, 0, None, 0)


def test_old_state_is_dropped(spark, scratch):
    """Three days on, nothing is left of the first lines but a host's open run."""
    lines = [(t, *line(t, host, 500, f"/{host}")) for t in (10, 20, 30) for host in ("a", "b")] + [(40, *line(40, "b"))]
    later = [(t, *line(t, "z", path="/z")) for t in (300_000, 300_001)]
    for job, held in ((log_monitor.stream_page_recoveries, 2), (log_monitor.stream_failing_hosts, 2)):
        _, state = run_in_batches(spark, scratch, job, lines + later, 2)
        left = spark.read.format("statestore").load(state)  # as of the latest batch
        assert left.count() == held, left.collect()
