"""Batch analytics over the web server access log.

Every job parses lines with the same column expressions (see
``marquee.functions.access_log``); Catalyst keeps only the patterns a job uses,
so a job that needs the endpoint never evaluates the other six.  Aggregates are
partial-then-final: the site root, about a tenth of all lines, is combined in
every map task rather than in one reducer.  Exact distinct counts are two-level
aggregates (group, value) then (group), which spreads a hot group over many
reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.access_log import PARSED_COLUMNS, file_hour, parse_access_log, utc_day, utc_hour
from marquee.operators.overlaps import daily_peaks
from marquee.operators.ranking import top_k, top_k_per_group
from marquee.operators.sketches import approx_quantiles, heavy_hitters, sketch_distinct
from marquee.operators.windows import windowed_counts
from marquee.session import scratch_path
from marquee.sources.tables import read_table

PARSED_FIELDS = ["host", "timestamp", "method", "endpoint", "protocol", "status", "content_size", "event_time"]


def parsed(log: DataFrame) -> DataFrame:
    """``file_name`` plus the parsed fields, one row per raw line."""
    return parse_access_log(log).select(*PARSED_COLUMNS)


def parse_quality(log: DataFrame) -> DataFrame:
    """Lines on which each parsed field is missing, plus the line count."""
    p = parsed(log)
    text = ["host", "timestamp", "method", "endpoint", "protocol"]
    checks = [F.count_if(F.col(c) == "").alias(c) for c in text]
    checks += [F.count_if(F.col(c).isNull()).alias(c) for c in ["status", "content_size", "event_time"]]
    checks.append(F.count(F.lit(1)).alias("lines"))
    one = p.agg(*checks)
    return one.unpivot([], one.columns, "field", "missing_lines").select(
        "field", F.col("missing_lines").cast("bigint")
    )


def endpoint_sliding_counts(log: DataFrame, size: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    return windowed_counts(parsed(log), "event_time", ["endpoint"], size, slide)


def hourly_endpoint_hits(log: DataFrame) -> DataFrame:
    p = parsed(log).where(F.col("event_time").isNotNull())
    return p.groupBy(utc_hour(F.col("event_time")).alias("hour_start"), "endpoint").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("content_size").cast("bigint").alias("bytes")
    )


def top_endpoints_per_window(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most hit endpoints in every UTC hour."""
    hits = windowed_counts(parsed(log), "event_time", ["endpoint"], "1 hour")
    ranked = top_k_per_group(
        hits, ["window_start"], [F.col("hits").desc(), F.col("endpoint").asc()], k
    )
    return ranked.select(F.col("window_start").alias("hour_start"), "rank", "endpoint", "hits")


def endpoint_status_counts(log: DataFrame) -> DataFrame:
    return parsed(log).groupBy("endpoint", "status").agg(F.count(F.lit(1)).alias("lines"))


def error_rate_by_hour(log: DataFrame) -> DataFrame:
    p = parsed(log).where(F.col("event_time").isNotNull())
    agg = p.groupBy(utc_hour(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )
    return agg.withColumn("error_share", (F.col("server_errors") / F.col("lines")).cast("double"))


def top_hosts(log: DataFrame, k: int = 10) -> DataFrame:
    counts = parsed(log).groupBy("host").agg(F.count(F.lit(1)).alias("lines"))
    return top_k(counts, [F.col("lines").desc(), F.col("host").asc()], k).select("rank", "host", "lines")


def bytes_by_endpoint(log: DataFrame) -> DataFrame:
    return parsed(log).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("content_size").alias("sized_lines"),
        F.sum("content_size").cast("bigint").alias("total_bytes"),
    )


def late_line_report(log: DataFrame) -> DataFrame:
    """Per shipped file: lines, timed lines, lines older than the file's hour."""
    p = parsed(log).withColumn("file_hour", file_hour(F.col("file_name")))
    late = F.col("event_time") < F.col("file_hour")
    lateness = F.unix_seconds(F.col("file_hour")) - F.unix_seconds(F.col("event_time"))
    return p.groupBy("file_name").agg(
        F.first("file_hour").alias("file_hour"),
        F.count(F.lit(1)).alias("lines"),
        F.count("event_time").alias("timed_lines"),
        F.count_if(late).alias("late_lines"),
        F.max(F.when(late, lateness)).cast("bigint").alias("max_lateness_seconds"),
    )


def duplicate_log_lines(log: DataFrame) -> DataFrame:
    """Exact line values seen more than once, with copies and distinct files.

    Almost all lines are unique.  Counting hashes first leaves only the others, and a few
    that share a hash, to be grouped as whole lines.
    """
    hashed = log.select("value", "file_name", F.xxhash64("value").alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    per_file = hashed.join(repeated, "_hash", "left_semi").groupBy("value", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_file.groupBy("value").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files")
    )
    return per_value.where(F.col("copies") > 1).select("value", "copies", "files")


def daily_unique_hosts(log: DataFrame) -> DataFrame:
    p = parsed(log).where(F.col("event_time").isNotNull())
    per_host = p.groupBy(utc_day(F.unix_seconds("event_time")).alias("day"), "endpoint", "host").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_host.groupBy("day", "endpoint").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("_n").alias("lines")
    )


def visitor_sessions(log: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits of each host: runs of lines less than ``gap`` apart.

    Lines of one host and instant are combined first, which spreads a busy host.  Spark also
    joins sessions that just touch, so theirs are a microsecond shorter than the gap.
    """
    timed = parsed(log).where(F.col("event_time").isNotNull())
    instants = timed.groupBy("host", "event_time").agg(
        F.count(F.lit(1)).alias("n"), F.sum("content_size").alias("size"), F.min("endpoint").alias("endpoint")
    )
    visits = instants.groupBy("host", F.session_window("event_time", f"{gap} -1 microseconds").alias("visit")).agg(
        F.min("event_time").alias("visit_start"),
        F.max("event_time").alias("visit_end"),
        F.sum("n").alias("hits"),
        F.sum("size").alias("bytes"),
        F.min_by("endpoint", "event_time").alias("landing_endpoint"),
        F.max_by("endpoint", "event_time").alias("leaving_endpoint"),
    )
    return visits.drop("visit")


def peak_open_visits(log: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Per UTC day: visits open at some time, and the most open at one instant with its time."""
    return daily_peaks(visitor_sessions(log, gap), "visit_start", "visit_end", count_name="visits")


def distinct_hosts_per_endpoint(log: DataFrame) -> DataFrame:
    return sketch_distinct(
        parsed(log), "endpoint", "host", estimate_name="hosts_estimate", rows_name="lines"
    )


def content_size_quantiles(log: DataFrame) -> DataFrame:
    q = approx_quantiles(
        parsed(log), "endpoint", "content_size", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, rows_name="sized_lines"
    )
    return q.select("endpoint", "sized_lines", *[F.col(c).cast("int").alias(c) for c in ["p50", "p95", "p99"]])


def heavy_hitter_endpoints(log: DataFrame, share: float = 0.01) -> DataFrame:
    return heavy_hitters(parsed(log), "endpoint", share=share)


# ---- jobs ----------------------------------------------------------------------------


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log")


def run_parse_access_log(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the parsed rows as a table and return it."""
    output = output or scratch_path(spark, "access_log_parsed")
    parsed(_log(spark, folder)).write.mode("error").parquet(output)
    return spark.read.parquet(output)


def run_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_sessions(_log(spark, folder))


def run_peak_open_visits(spark: SparkSession, folder: str) -> DataFrame:
    return peak_open_visits(_log(spark, folder))


def run_access_log_parse_quality(spark, folder):
    return parse_quality(_log(spark, folder))


def run_endpoint_sliding_counts(spark, folder):
    return endpoint_sliding_counts(_log(spark, folder))


def run_top_endpoints_per_window(spark, folder):
    return top_endpoints_per_window(_log(spark, folder))


def run_hourly_endpoint_hits(spark, folder):
    return hourly_endpoint_hits(_log(spark, folder))


def run_endpoint_status_counts(spark, folder):
    return endpoint_status_counts(_log(spark, folder))


def run_error_rate_by_hour(spark, folder):
    return error_rate_by_hour(_log(spark, folder))


def run_top_hosts(spark, folder):
    return top_hosts(_log(spark, folder))


def run_bytes_by_endpoint(spark, folder):
    return bytes_by_endpoint(_log(spark, folder))


def run_late_line_report(spark, folder):
    return late_line_report(_log(spark, folder))


def run_duplicate_log_lines(spark, folder):
    return duplicate_log_lines(_log(spark, folder))


def run_daily_unique_hosts(spark, folder):
    return daily_unique_hosts(_log(spark, folder))


def run_distinct_hosts_per_endpoint_approx(spark, folder):
    return distinct_hosts_per_endpoint(_log(spark, folder))


def run_content_size_quantiles_approx(spark, folder):
    return content_size_quantiles(_log(spark, folder))


def run_heavy_hitter_endpoints_approx(spark, folder):
    return heavy_hitter_endpoints(_log(spark, folder))


# ---- reference SQL (DuckDB) ---------------------------------------------------------

# The parsed log, written with DuckDB's regular expressions; the UTC instant is the
# local time minus the signed offset, so the result does not depend on a time zone.
PARSED_LOG_SQL = r"""
SELECT file_name, value, host, ts AS timestamp, method, endpoint, protocol, status, content_size,
       CASE WHEN ts <> '' THEN
         CAST(try_strptime(substr(ts, 1, 20), '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP)
         - to_minutes(CAST(CASE WHEN substr(ts, 22, 1) = '-' THEN -1 ELSE 1 END
                           * (TRY_CAST(substr(ts, 23, 2) AS INTEGER) * 60 + TRY_CAST(substr(ts, 25, 2) AS INTEGER)) AS BIGINT))
       END AS event_time
FROM (
  SELECT file_name, value,
         regexp_extract(value, '^(\S+)\s', 1) AS host,
         regexp_extract(value, '\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]', 1) AS ts,
         regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 1) AS method,
         regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 2) AS endpoint,
         regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 3) AS protocol,
         TRY_CAST(NULLIF(regexp_extract(value, '\s(\d{3})\s', 1), '') AS INTEGER) AS status,
         TRY_CAST(NULLIF(regexp_extract(value, '\s(\d+)$', 1), '') AS INTEGER) AS content_size
  FROM access_log) r
"""

PARSE_ACCESS_LOG_SQL = f"SELECT * EXCLUDE (value) FROM ({PARSED_LOG_SQL}) p"

ACCESS_LOG_PARSE_QUALITY_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT 'host' AS field, CAST(COUNT(*) FILTER (WHERE host = '') AS BIGINT) AS missing_lines FROM p
UNION ALL SELECT 'timestamp', COUNT(*) FILTER (WHERE timestamp = '') FROM p
UNION ALL SELECT 'method', COUNT(*) FILTER (WHERE method = '') FROM p
UNION ALL SELECT 'endpoint', COUNT(*) FILTER (WHERE endpoint = '') FROM p
UNION ALL SELECT 'protocol', COUNT(*) FILTER (WHERE protocol = '') FROM p
UNION ALL SELECT 'status', COUNT(*) FILTER (WHERE status IS NULL) FROM p
UNION ALL SELECT 'content_size', COUNT(*) FILTER (WHERE content_size IS NULL) FROM p
UNION ALL SELECT 'event_time', COUNT(*) FILTER (WHERE event_time IS NULL) FROM p
UNION ALL SELECT 'lines', COUNT(*) FROM p
"""

ENDPOINT_SLIDING_COUNTS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}),
w AS (SELECT time_bucket(INTERVAL 10 SECOND, event_time) - k * INTERVAL 10 SECOND AS window_start, endpoint
      FROM p, (VALUES (0), (1), (2)) v(k) WHERE event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, endpoint,
       CAST(COUNT(*) AS BIGINT) AS hits
FROM w GROUP BY window_start, endpoint
"""

HOURLY_ENDPOINT_HITS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, endpoint, CAST(COUNT(*) AS BIGINT) AS hits,
       CAST(SUM(content_size) AS BIGINT) AS bytes
FROM ({PARSED_LOG_SQL}) p WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

TOP_ENDPOINTS_PER_WINDOW_SQL = f"""
SELECT hour_start, rank, endpoint, hits FROM (
  SELECT hour_start, endpoint, hits,
         CAST(row_number() OVER (PARTITION BY hour_start ORDER BY hits DESC, endpoint ASC) AS INTEGER) AS rank
  FROM (SELECT date_trunc('hour', event_time) AS hour_start, endpoint, CAST(COUNT(*) AS BIGINT) AS hits
        FROM ({PARSED_LOG_SQL}) p WHERE event_time IS NOT NULL GROUP BY 1, 2) h) r
WHERE rank <= 3
"""

ENDPOINT_STATUS_COUNTS_SQL = f"""
SELECT endpoint, status, CAST(COUNT(*) AS BIGINT) AS lines FROM ({PARSED_LOG_SQL}) p GROUP BY 1, 2
"""

ERROR_RATE_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
       COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) / COUNT(*) AS error_share
FROM ({PARSED_LOG_SQL}) p WHERE event_time IS NOT NULL GROUP BY 1
"""

TOP_HOSTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY lines DESC, host ASC) AS INTEGER) AS rank, host, lines
  FROM (SELECT host, CAST(COUNT(*) AS BIGINT) AS lines FROM ({PARSED_LOG_SQL}) p GROUP BY host) h) r
WHERE rank <= 10
"""

BYTES_BY_ENDPOINT_SQL = f"""
SELECT endpoint, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(content_size) AS BIGINT) AS sized_lines,
       CAST(SUM(content_size) AS BIGINT) AS total_bytes
FROM ({PARSED_LOG_SQL}) p GROUP BY endpoint
"""

LATE_LINE_REPORT_SQL = f"""
WITH p AS (SELECT *, strptime(regexp_extract(file_name, 'access-(\\d{{4}}-\\d{{2}}-\\d{{2}}-\\d{{2}})\\.log$', 1),
                              '%Y-%m-%d-%H') AS file_hour
           FROM ({PARSED_LOG_SQL}) q)
SELECT file_name, any_value(file_hour) AS file_hour, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(event_time) AS BIGINT) AS timed_lines,
       CAST(COUNT(*) FILTER (WHERE event_time < file_hour) AS BIGINT) AS late_lines,
       CAST(MAX(epoch(file_hour) - epoch(event_time)) FILTER (WHERE event_time < file_hour) AS BIGINT)
         AS max_lateness_seconds
FROM p GROUP BY file_name
"""

DUPLICATE_LOG_LINES_SQL = """
SELECT value, CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT file_name) AS BIGINT) AS files
FROM access_log GROUP BY value HAVING COUNT(*) > 1
"""

VISITOR_SESSIONS_SQL = f"""
WITH t AS (SELECT host, event_time, endpoint, content_size FROM ({PARSED_LOG_SQL}) p WHERE event_time IS NOT NULL),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY host ORDER BY event_time) AS before FROM t),
v AS (SELECT *, COUNT(*) FILTER (WHERE before IS NULL OR event_time - before >= INTERVAL 30 MINUTE)
                OVER (PARTITION BY host ORDER BY event_time) AS visit FROM g),
b AS (SELECT host, visit, MIN(event_time) AS visit_start, MAX(event_time) AS visit_end, CAST(COUNT(*) AS BIGINT) AS hits,
             CAST(SUM(content_size) AS BIGINT) AS bytes FROM v GROUP BY host, visit)
SELECT b.host, visit_start, visit_end, hits, bytes,
       MIN(endpoint) FILTER (WHERE event_time = visit_start) AS landing_endpoint,
       MIN(endpoint) FILTER (WHERE event_time = visit_end) AS leaving_endpoint
FROM b JOIN v ON b.host = v.host AND b.visit = v.visit GROUP BY ALL
"""

# Counts the open visits anew at each start and each midnight.
PEAK_OPEN_VISITS_SQL = f"""
WITH v AS MATERIALIZED ({VISITOR_SESSIONS_SQL}),
d AS (SELECT CAST(unnest(generate_series(date_trunc('day', MIN(visit_start)), MAX(visit_end), INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM v),
i AS (SELECT day AS moment FROM d UNION SELECT visit_start FROM v),
s AS (SELECT moment, COUNT(*) AS n FROM i JOIN v ON visit_start <= moment GROUP BY moment),
e AS (SELECT moment, COUNT(*) AS n FROM i JOIN v ON visit_end < moment GROUP BY moment),
o AS (SELECT moment, COALESCE(s.n, 0) - COALESCE(e.n, 0) AS open FROM i LEFT JOIN s USING (moment) LEFT JOIN e USING (moment)),
p AS (SELECT day, MAX(open) AS peak, arg_min(moment, (-open, moment)) AS peak_at FROM d JOIN o ON date_trunc('day', moment) = day GROUP BY day)
SELECT CAST(day AS DATE) AS day,
       CAST((SELECT COUNT(*) FROM v WHERE visit_start < day + INTERVAL 1 DAY AND visit_end >= day) AS BIGINT) AS visits,
       CAST(peak AS BIGINT) AS peak, peak_at
FROM p WHERE peak > 0
"""

DAILY_UNIQUE_HOSTS_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, endpoint, CAST(COUNT(DISTINCT host) AS BIGINT) AS hosts,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM ({PARSED_LOG_SQL}) p WHERE event_time IS NOT NULL GROUP BY 1, 2
"""
