"""Structured Streaming jobs over access-log lines as they land.

Sources are file streams of ``(file_name, value)`` Parquet files (a landing folder
or a table path, see ``read_table_stream``).  Parsing and window counting use
the same functions as the batch jobs, so a stream over a table equals the batch
result over it.

Every job keeps its progress -- and, for aggregates, its state -- in a checkpoint
folder, so a stopped job restarted on the same checkpoint reads only new files
and neither loses nor double-counts a line.  Sinks:

* appends go to a Parquet file sink, whose commit log makes them exactly-once;
* complete-mode aggregates (the live rankings) write each batch's full result as a new
  version of their table; ``current_table`` reads the latest complete one, and older ones
  go once the next is complete, except the one before, which may still be read;
* update-mode aggregates append their changed rows tagged with the batch id; the
  current value of a key is its row from the latest batch.

Complete mode keeps every window in state for ever; ``watermarked_window_counts``
is the bounded-state form for long-running jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.functions.access_log import PARSED_COLUMNS, parse_access_log
from marquee.operators.ranking import with_position
from marquee.operators.windows import windowed_counts
from marquee.session import remove_own_folder, scratch_path
from marquee.sources.tables import read_table_stream, stream_path, table_path


def log_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``file_name, value`` rows from a landing folder or glob."""
    return read_table_stream(spark, source, "access_log", max_files_per_trigger)


def table_source(folder: str) -> str:
    """The stream pattern that reads the access-log table of ``folder``."""
    return stream_path(table_path(folder, "access_log"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    return parse_access_log(lines).select(*PARSED_COLUMNS)


def arrival_stamped(lines: DataFrame) -> DataFrame:
    """Stamp rows with the processing time of the micro-batch that reads them."""
    return lines.select("file_name", "value", F.current_timestamp().alias("arrival_time"))


def _start(writer: DataStreamWriter, name: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a query that ends with its input or, with ``every`` (an interval), when it is stopped."""
    timing = {"processingTime": every} if every else {"availableNow": True}
    return writer.queryName(name).option("checkpointLocation", checkpoint).trigger(**timing).start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _appends(rows: DataFrame, output: str) -> DataStreamWriter:
    return rows.writeStream.format("parquet").option("path", output).outputMode("append")


def append_to_table(rows: DataFrame, output: str, checkpoint: str, name: str) -> None:
    """Append a stream's rows to a Parquet table, each exactly once."""
    _finish(_start(_appends(rows, output), name, checkpoint))


def _versions(spark: SparkSession, output: str) -> list[int]:
    """Complete versions of a table, oldest first."""
    root = spark._jvm.org.apache.hadoop.fs.Path(output)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    folders = [s.getPath() for s in files.listStatus(root) if s.getPath().getName().startswith("version-")]
    done = [p for p in folders if files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(int(p.getName().removeprefix("version-")) for p in done)


def current_table(spark: SparkSession, output: str) -> DataFrame:
    """The latest complete result of a complete-mode aggregate."""
    return spark.read.parquet(f"{output}/version-{_versions(spark, output)[-1]}")


def _new_version(output: str, ranking: list[Column] | None) -> Callable[[DataFrame, int], None]:
    written: list[int] = []  # by this run; only these are ever removed

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sorted_rows = f"{output}/sorted-{batch_id}-{uuid.uuid4().hex}"

        def pin(rows: DataFrame) -> DataFrame:
            rows.write.parquet(sorted_rows)
            return spark.read.parquet(sorted_rows)

        result = with_position(batch, ranking, pin=pin) if ranking else batch
        # A batch that is replayed after a failure replaces its own version.
        result.write.mode("overwrite").parquet(f"{output}/version-{batch_id}")
        if ranking:
            remove_own_folder(spark, sorted_rows)
        written.append(batch_id)
        while len(written) > 2:
            remove_own_folder(spark, f"{output}/version-{written.pop(0)}")

    return write


def _versions_of(aggregate: DataFrame, output: str, ranking: list[Column] | None = None) -> DataStreamWriter:
    return aggregate.writeStream.outputMode("complete").foreachBatch(_new_version(output, ranking))


def complete_to_table(
    aggregate: DataFrame, output: str, checkpoint: str, name: str, ranking: list[Column] | None = None
) -> None:
    """Run a complete-mode aggregate; each batch's full result is a new version in ``output``.

    With ``ranking`` every batch's result gets a 1-based ``position`` in that order.
    """
    _finish(_start(_versions_of(aggregate, output, ranking), name, checkpoint))


def _append_updates(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(output)

    return write


def update_to_table(changes: DataFrame, output: str, checkpoint: str, name: str, mode: str = "update") -> None:
    """Run a stream of changed rows, appending those of each batch."""
    _finish(_start(changes.writeStream.outputMode(mode).foreachBatch(_append_updates(output)), name, checkpoint))


def latest_values(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The current value of every key: its row from the latest batch."""
    value_cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def watermarked_window_counts(
    parsed: DataFrame, keys: list[str], size: str, slide: str, allowed_lateness: str, count_name: str = "hits"
) -> DataFrame:
    """Window counts whose state is dropped once the watermark passes a window's end.

    Lines older than the latest event time seen minus ``allowed_lateness`` are
    dropped instead of reopening closed windows.
    """
    timed = parsed.where(F.col("event_time").isNotNull()).withWatermark("event_time", allowed_lateness)
    return windowed_counts(timed, "event_time", keys, size, slide, count_name)


def ranking_order() -> list[Column]:
    """Hits descending, then window start, then endpoint."""
    return [F.col("hits").desc(), F.col("window_start").asc(), F.col("endpoint").asc()]


# ---- jobs: a stream over a table or landing folder ----------------------------------


def stream_paths(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    """The given table and checkpoint folders, or fresh ones."""
    base = scratch_path(spark, "streams", name)
    return output or f"{base}/table", checkpoint or f"{base}/checkpoint"


def stream_parsed_table(
    spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse new lines into a typed table; rerun on the same checkpoint to continue."""
    output, checkpoint = stream_paths(spark, "access_log_parsed", output, checkpoint)
    rows = parsed_lines(log_lines(spark, source, max_files_per_trigger))
    append_to_table(rows, output, checkpoint, "access_log_parsed")
    return spark.read.parquet(output)


def _endpoint_hits(spark: SparkSession, source: str, size: str, slide: str, arrival_time: bool) -> DataFrame:
    timed = parsed_lines(log_lines(spark, source))
    if arrival_time:
        timed = timed.withColumn("event_time", F.current_timestamp())
    return windowed_counts(timed, "event_time", ["endpoint"], size, slide)


def stream_endpoint_ranking(
    spark: SparkSession, source: str, size: str, slide: str, name: str,
    arrival_time: bool = False, output: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """Ranking of (window, endpoint) hits, re-emitted after every batch until the input ends."""
    output, checkpoint = stream_paths(spark, name, output, checkpoint)
    complete_to_table(_endpoint_hits(spark, source, size, slide, arrival_time), output, checkpoint, name, ranking_order())
    return current_table(spark, output)


def watch_endpoint_ranking(
    spark: SparkSession, source: str, output: str, checkpoint: str, size: str = "30 seconds", slide: str = "10 seconds",
    arrival_time: bool = True, every: str = "10 seconds",
) -> StreamingQuery:
    """Keep the ranking in ``output`` up to date until the returned query is stopped.

    ``current_table`` reads the latest complete ranking while the query runs.
    """
    hits = _endpoint_hits(spark, source, size, slide, arrival_time)
    return _start(_versions_of(hits, output, ranking_order()), "endpoint_ranking", checkpoint, every)


def stream_window_counts(
    spark: SparkSession, source: str, keys: list[str], size: str, slide: str, name: str,
    count_name: str = "hits", output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Window counts per ``keys`` with state in the checkpoint; rerun to continue."""
    output, checkpoint = stream_paths(spark, name, output, checkpoint)
    parsed = parsed_lines(log_lines(spark, source, max_files_per_trigger))
    counts = windowed_counts(parsed, "event_time", keys, size, slide, count_name)
    complete_to_table(counts, output, checkpoint, name)
    return current_table(spark, output)


def stream_watermarked_counts(
    spark: SparkSession, source: str, size: str = "30 seconds", slide: str = "10 seconds",
    allowed_lateness: str = "8 hours", output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-endpoint window counts with bounded state; returns the current counts.

    Files hold lines up to six hours older than the hour they stand for, and arrive an hour
    after it began; the default lateness keeps them all.
    """
    output, checkpoint = stream_paths(spark, "endpoint_counts_watermarked", output, checkpoint)
    parsed = parsed_lines(log_lines(spark, source, max_files_per_trigger))
    counts = watermarked_window_counts(parsed, ["endpoint"], size, slide, allowed_lateness)
    update_to_table(counts, output, checkpoint, "endpoint_counts_watermarked")
    return latest_values(spark.read.parquet(output), ["window_start", "window_end", "endpoint"])


def stream_arrival_stamps(
    spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    output, checkpoint = stream_paths(spark, "stream_arrival_stamp", output, checkpoint)
    stamped = arrival_stamped(log_lines(spark, source, max_files_per_trigger))
    append_to_table(stamped, output, checkpoint, "stream_arrival_stamp")
    return spark.read.parquet(output)


def text_log_lines(spark: SparkSession, folder: str, suffix: str = ".log") -> DataFrame:
    """Streaming ``file_name, value`` rows from plain-text logs anywhere below ``folder``.

    ``file_name`` is a file's place in the folder, up to and including ``suffix``; what a
    log server adds after it (a part number, say) is left out.
    """
    lines = spark.readStream.option("recursiveFileLookup", True).text(folder)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    base = folder.rstrip("/").split("://")[-1].removeprefix("file:").lstrip("/")
    inside = F.substring_index(path, f"/{base}/" if base else "/", -1)
    name = F.concat(F.substring_index(inside, suffix, 1), F.lit(suffix))
    return lines.select(F.when(F.contains(inside, F.lit(suffix)), name).otherwise(inside).alias("file_name"), "value")


def watch_text_logs(
    spark: SparkSession, folder: str, output: str, checkpoint: str, every: str = "10 seconds"
) -> StreamingQuery:
    """Parse new text log lines into the table ``output`` until the returned query is stopped.

    Files that appear while it runs are read at the next interval, and an idle folder doesn't
    end it.  Started again on the same checkpoint, it goes on from there.
    """
    rows = parsed_lines(text_log_lines(spark, folder))
    return _start(_appends(rows, output), "text_logs", checkpoint, every)


# ---- jobs over a folder of tables ---------------------------------------------------


def run_top_endpoints_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return stream_endpoint_ranking(
        spark, table_source(folder), "30 seconds", "10 seconds", "top_endpoints_event_time"
    ).select("window_start", "window_end", "endpoint", "hits", F.col("position").cast("bigint"))


def run_top_endpoints_arrival_time(spark: SparkSession, folder: str) -> DataFrame:
    return stream_endpoint_ranking(
        spark, table_source(folder), "30 seconds", "10 seconds", "top_endpoints_arrival_time", arrival_time=True
    ).select("window_start", "window_end", "endpoint", "hits", F.col("position").cast("bigint"))


def run_top_endpoints_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_endpoint_ranking(
        spark, table_source(folder), "3 hours", "1 hour", "top_endpoints_hourly_stream"
    ).select("window_start", "window_end", "endpoint", "hits", F.col("position").cast("bigint"))


def run_status_window_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_window_counts(
        spark, table_source(folder), ["status"], "30 seconds", "10 seconds", "status_window_counts",
        count_name="lines",
    )


def run_stream_arrival_stamp(spark: SparkSession, folder: str) -> DataFrame:
    return stream_arrival_stamps(spark, table_source(folder))


def run_endpoint_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    return stream_watermarked_counts(spark, table_source(folder))


# ---- reference SQL (DuckDB) ---------------------------------------------------------


def _ranking_sql(size_seconds: int, slide_seconds: int) -> str:
    from marquee.plans.weblog import PARSED_LOG_SQL

    copies = ", ".join(f"({k})" for k in range(size_seconds // slide_seconds))
    return f"""
WITH p AS ({PARSED_LOG_SQL}),
w AS (SELECT time_bucket(INTERVAL {slide_seconds} SECOND, event_time) - k * INTERVAL {slide_seconds} SECOND
             AS window_start, endpoint
      FROM p, (VALUES {copies}) v(k) WHERE event_time IS NOT NULL),
c AS (SELECT window_start, window_start + INTERVAL {size_seconds} SECOND AS window_end, endpoint,
             CAST(COUNT(*) AS BIGINT) AS hits
      FROM w GROUP BY window_start, endpoint)
SELECT window_start, window_end, endpoint, hits,
       CAST(row_number() OVER (ORDER BY hits DESC, window_start ASC, endpoint ASC) AS BIGINT) AS position
FROM c
"""


TOP_ENDPOINTS_EVENT_TIME_SQL = _ranking_sql(30, 10)

TOP_ENDPOINTS_HOURLY_STREAM_SQL = _ranking_sql(3 * 3600, 3600)


def _status_sql() -> str:
    from marquee.plans.weblog import PARSED_LOG_SQL

    return f"""
WITH p AS ({PARSED_LOG_SQL}),
w AS (SELECT time_bucket(INTERVAL 10 SECOND, event_time) - k * INTERVAL 10 SECOND AS window_start, status
      FROM p, (VALUES (0), (1), (2)) v(k) WHERE event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, status, CAST(COUNT(*) AS BIGINT) AS lines
FROM w GROUP BY window_start, status
"""


STATUS_WINDOW_COUNTS_STREAM_SQL = _status_sql()
