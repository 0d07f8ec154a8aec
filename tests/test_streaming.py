import datetime as dt
import os

from pyspark.sql import functions as F

from marquee.plans import weblog
from marquee.streaming import log_stream
from tests.oracle import normalise


def _rows(df, cols):
    return normalise([tuple(r) for r in df.select(*cols).collect()])


def test_event_time_ranking_equals_batch(spark, small_folder):
    live = log_stream.run_top_endpoints_event_time(spark, small_folder)
    log = spark.read.parquet(f"{small_folder}/access_log.parquet")
    batch = weblog.endpoint_sliding_counts(log)
    cols = ["window_start", "window_end", "endpoint", "hits"]
    assert _rows(live, cols) == _rows(batch, cols)
    positions = sorted(r.position for r in live.select("position").collect())
    assert positions == list(range(1, len(positions) + 1))
    ordered = live.orderBy("position").collect()
    keys = [(-r.hits, r.window_start, r.endpoint) for r in ordered]
    assert keys == sorted(keys)


def test_hourly_ranking_and_status_counts(spark, small_folder):
    live = log_stream.run_top_endpoints_hourly_stream(spark, small_folder)
    log = spark.read.parquet(f"{small_folder}/access_log.parquet")
    timed = weblog.parsed(log).where("event_time IS NOT NULL").count()
    assert live.agg(F.sum("hits")).first()[0] == 3 * timed
    status = log_stream.run_status_window_counts_stream(spark, small_folder)
    assert status.agg(F.sum("lines")).first()[0] == 3 * timed


def _land(spark, folder, lines):
    spark.createDataFrame([("f.log", v) for v in lines], "file_name string, value string").coalesce(1).write.mode(
        "append"
    ).parquet(folder)


def _line(ts):
    """A made-up access-log line at the given local time (UTC offset +0000)."""
    return f'1.1.1.1 - - [{ts} +0000] "GET /x HTTP/1.1" 200 10'


def test_restart_neither_loses_nor_repeats(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    first = [_line("05/Jan/2024:10:00:05"), _line("05/Jan/2024:10:20:00")]
    second = [_line("05/Jan/2024:11:30:00"), _line("05/Jan/2024:10:00:05")]
    _land(spark, landing, first)
    run = dict(keys=["endpoint"], size="3 hours", slide="1 hour", name="restart_test", output=out, checkpoint=ckpt)
    log_stream.stream_window_counts(spark, landing, **run)
    _land(spark, landing, second)
    after = log_stream.stream_window_counts(spark, landing, **run)
    got = {r.window_start.strftime("%H:%M"): r.hits for r in after.collect()}
    assert got == {"08:00": 3, "09:00": 4, "10:00": 4, "11:00": 1}

    parsed_out, parsed_ckpt = os.path.join(scratch, "parsed"), os.path.join(scratch, "parsed_ckpt")
    log_stream.stream_parsed_table(spark, landing, output=parsed_out, checkpoint=parsed_ckpt)
    again = log_stream.stream_parsed_table(spark, landing, output=parsed_out, checkpoint=parsed_ckpt)
    assert again.count() == 4


def test_watermark_drops_lines_later_than_allowance(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    run = dict(size="30 seconds", slide="10 seconds", allowed_lateness="1 hour", output=out, checkpoint=ckpt)
    _land(spark, landing, [_line("05/Jan/2024:12:00:05")])
    log_stream.stream_watermarked_counts(spark, landing, **run)
    # A line two hours behind the newest one arrives after the watermark moved on.
    _land(spark, landing, [_line("05/Jan/2024:10:00:05"), _line("05/Jan/2024:12:00:06")])
    counts = log_stream.stream_watermarked_counts(spark, landing, **run)
    got = {r.window_start.strftime("%H:%M:%S"): r.hits for r in counts.collect()}
    assert got == {"11:59:40": 2, "11:59:50": 2, "12:00:00": 2}


def test_arrival_stamps_lie_within_the_run(spark, small_folder):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    stamped = log_stream.run_stream_arrival_stamp(spark, small_folder)
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    rows = spark.read.parquet(f"{small_folder}/access_log.parquet").count()
    assert stamped.count() == rows
    lo, hi = stamped.agg(F.min("arrival_time"), F.max("arrival_time")).first()
    assert start <= lo <= hi <= end
