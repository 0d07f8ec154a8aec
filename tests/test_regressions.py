"""Hand-worked cases with expected values that come from no query of the library."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from marquee.functions.access_log import parse_access_log
from marquee.functions.numeric import money_cents
from marquee.functions.text_fields import parse_purchase_fields
from marquee.operators.pairs import pair_sums
from marquee.plans import housing, movies, weblog
from marquee.streaming import log_stream


def test_money_rounds_once(spark):
    amounts = spark.createDataFrame([(1.0049999999999,), (1.005,), (-1.005,), (2.0,)], "a double")
    assert [str(r[0]) for r in amounts.select(money_cents(F.col("a"))).collect()] == ["1.00", "1.01", "-1.01", "2.00"]


def test_a_line_feed_is_no_part_of_a_number(spark):
    lines = spark.createDataFrame([("7\n,8,1.50",), ("7,8,1.50\n",), ("7,8,1.50",)], "line string")
    got = [(r.customer_id, r.item_id, r.amount and float(r.amount)) for r in parse_purchase_fields(lines).collect()]
    assert got == [(None, 8, 1.5), (7, 8, None), (7, 8, 1.5)]


def test_long_unclosed_request_parses_quickly(spark):
    line = '1.1.1.1 - - [05/Jan/2026:10:00:05 +0000] "GET /' + "a" * 65_536  # made up: no closing quote
    start = time.time()
    row = parse_access_log(spark.createDataFrame([("f", line)], "file_name string, value string")).first()
    assert row.endpoint == "" and row.host == "1.1.1.1" and time.time() - start < 20


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_hours_days_and_months_are_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    line = '1.1.1.1 - - [05/Jan/2026:23:40:00 +0000] "GET /x HTTP/1.1" 200 10'  # made-up line
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        log = spark.createDataFrame([("web/access-2026-01-05-23.log", line)], "file_name string, value string")
        hour = int(dt.datetime(2026, 1, 5, 23, tzinfo=dt.timezone.utc).timestamp())
        assert weblog.hourly_endpoint_hits(log).select(F.unix_seconds("hour_start")).first()[0] == hour
        assert weblog.late_line_report(log).first().late_lines == 0
        assert str(weblog.daily_unique_hosts(log).first().day) == "2026-01-05"
        ratings = spark.createDataFrame([(1, 1, 5, 1740787200)], "user_id long, movie_id long, rating int, rated_at long")
        assert str(movies.ratings_monthly_volume(ratings).first().month) == "2025-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_predictions_follow_a_replaced_table(spark, small_folder, scratch):
    sales = spark.read.parquet(f"{small_folder}/house_sales.parquet")
    means = []
    for factor in (1, 100):
        sales.withColumn("unit_price", F.col("unit_price") * factor).write.mode("overwrite").parquet(f"{scratch}/house_sales.parquet")
        means.append(housing.run_predict_unit_price(spark, scratch).agg(F.avg("prediction")).first()[0])
    assert 90 < means[1] / means[0] < 110


def test_one_member_with_thousands_of_movies(spark):
    rows = spark.range(1500).select(F.lit(1).alias("user_id"), F.col("id").alias("movie_id"), F.lit(5).alias("rating"))
    sums = pair_sums(rows)
    assert sums.count() == 1500 * 1499 // 2 and sums.agg(F.max("support")).first()[0] == 1


def _line(ts):
    return f'1.1.1.1 - - [{ts} +0000] "GET /x HTTP/1.1" 200 10'  # made-up line


def test_lines_six_hours_late_are_kept_over_several_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    run = dict(output=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "state"))
    for ts in ("05/Jan/2026:12:00:05", "05/Jan/2026:06:00:05", "05/Jan/2026:12:30:05", "05/Jan/2026:06:00:06"):
        spark.createDataFrame([("f", _line(ts))], "file_name string, value string").write.mode("append").parquet(landing)
        counts = log_stream.stream_watermarked_counts(spark, landing, **run)
    assert counts.agg(F.sum("hits")).first()[0] == 12


def test_ranked_stream_keeps_two_versions_and_no_sorted_rows(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i in range(4):
        spark.createDataFrame([("f", _line(f"05/Jan/2026:12:0{i}:05"))], "file_name string, value string").coalesce(1).write.mode("append").parquet(landing)
    lines = log_stream.read_table_stream(spark, landing, "access_log", 1)
    counts = log_stream.windowed_counts(log_stream.parsed_lines(lines), "event_time", ["endpoint"], "1 hour", None)
    log_stream.complete_to_table(counts, out, os.path.join(scratch, "state"), "versions", log_stream.ranking_order())
    assert len([n for n in os.listdir(out) if not n.startswith(".")]) == 2
    assert log_stream.current_table(spark, out).first().hits == 4


def test_text_logs_are_followed_until_stopped(spark, scratch):
    folder, out, state = (os.path.join(scratch, p) for p in ("logs", "out", "state"))
    os.makedirs(os.path.join(folder, "web-01"))

    def add(i):
        with open(os.path.join(folder, "web-01", f"a{i}.log"), "w") as file:
            file.write(_line(f"05/Jan/2026:12:0{i}:05") + "\n\n")

    add(0)
    running = log_stream.watch_text_logs(spark, folder, out, state, every="200 milliseconds")
    running.processAllAvailable()
    add(1)  # lands while the job runs
    running.processAllAvailable()
    assert spark.read.parquet(out).count() == 4
    time.sleep(1)
    assert running.isActive  # an idle folder doesn't end it
    running.stop()
    add(2)
    again = log_stream.watch_text_logs(spark, folder, out, state, every="200 milliseconds")
    again.processAllAvailable()
    again.stop()
    rows = spark.read.parquet(out).collect()
    assert sorted((r.file_name, r.endpoint) for r in rows) == [(f"web-01/a{i}.log", e) for i in range(3) for e in ("", "/x")]


def test_ranking_is_emitted_again_until_stopped(spark, scratch):
    landing, out, state = (os.path.join(scratch, p) for p in ("landing", "out", "state"))

    def add(minute):
        line = _line(f"05/Jan/2026:12:{minute}:05")
        spark.createDataFrame([("f", line)], "file_name string, value string").coalesce(1).write.mode("append").parquet(landing)

    add(10)
    running = log_stream.watch_endpoint_ranking(
        spark, landing, out, state, size="1 hour", slide="1 hour", arrival_time=False, every="200 milliseconds"
    )
    running.processAllAvailable()
    assert log_stream.current_table(spark, out).first().hits == 1
    add(20)
    running.processAllAvailable()
    assert running.isActive and log_stream.current_table(spark, out).first().hits == 2
    running.stop()
    assert not running.isActive
