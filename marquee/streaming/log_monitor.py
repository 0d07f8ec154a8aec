"""Streams that watch the access log: broken pages, failing hosts and traffic without copies.

Files come in the order of the hours they stand for.  A line counts if it is at most a day
older or newer than its file's hour, so once a file is read, no line can follow that is over
two days older than the newest one.  That is the watermark: state older than it is dropped.

Lines of one place in time may still arrive in any order and in any batch.  So the recovery
and alert jobs write what is known after each batch, and a later batch replaces what it
changes.  However the log is cut into batches, the current table ends up the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.functions.access_log import file_hour, parse_access_log, utc_day
from marquee.streaming.log_stream import complete_to_table, current_table, latest_values, log_lines, stream_paths, update_to_table

MOST_SECONDS_OFF = 24 * 3600
SECOND_BITS = 34  # enough for seconds since 1970 over the next centuries
LATENESS = "49 hours"  # twice the most a line may be off, and an hour to be safe


def timely_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines near the hour of their file, with the digest ``line_id`` of the raw line."""
    parsed = parse_access_log(lines.withColumn("line_id", F.md5("value")))
    off = F.abs(F.unix_seconds("event_time") - F.unix_seconds(file_hour(F.col("file_name"))))
    return parsed.where(off <= MOST_SECONDS_OFF).withWatermark("event_time", LATENESS)


# ---- recovery of broken pages --------------------------------------------------------


def _next_success(failed: np.ndarray, good: np.ndarray, wait: int) -> np.ndarray:
    """For each failure the first later success at most ``wait`` seconds on, else -1."""
    after = np.searchsorted(good, failed, side="right")
    found = np.append(good, -1)[after]
    return np.where((found >= 0) & (found - failed <= wait), found, -1)


def _match_recoveries(wait: int):
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Errors of some pages in one time slot against the successes of this slot and the next.

        A place is a page's number and a second, so one search serves all pages: places of two
        pages are always further apart than ``wait``.
        """
        if state.hasTimedOut:
            state.remove()
            return
        old = state.get if state.exists else ([], [], [], [])
        old_pages, old_failed, old_errors, old_good = np.array(old[0], object), *(np.array(v, np.int64) for v in old[1:])
        rows = pd.concat(frames)
        numbers, pages = pd.factorize(np.concatenate([old_pages, rows["page"].to_numpy(object)]))  # known pages keep theirs
        places = (numbers[len(old_pages) :].astype(np.int64) << SECOND_BITS) + rows["second"].to_numpy()
        bad = rows["failed"].to_numpy()
        failed, where = np.unique(np.concatenate([old_failed, places[bad]]), return_inverse=True)
        errors = np.bincount(where, np.concatenate([old_errors, np.ones(bad.sum())]), len(failed)).astype(np.int64)
        good = np.union1d(old_good, places[~bad])
        state.update((pages.tolist(), failed.tolist(), errors.tolist(), good.tolist()))
        state.setTimeoutTimestamp(((int(key[1]) + 2) * wait + 1) * 1000)

        recovered = _next_success(failed, good, wait)
        before = dict(zip(old_failed.tolist(), zip(old_errors.tolist(), _next_success(old_failed, old_good, wait).tolist(), strict=True), strict=True))
        new = [i for i, now in enumerate(zip(errors.tolist(), recovered.tolist(), strict=True)) if before.get(int(failed[i])) != now]
        if new:
            second = failed[new] & ((1 << SECOND_BITS) - 1)
            seconds = np.where(recovered[new] >= 0, recovered[new] - failed[new], -1)
            yield pd.DataFrame({"page": pages[failed[new] >> SECOND_BITS], "failed": second, "errors": errors[new], "seconds": seconds})

    return run


def page_recoveries(lines: DataFrame, wait: int = 3600, groups: int = 8) -> DataFrame:
    """Changes to each page's errors and to their next success within ``wait`` seconds.

    State is kept per slot of ``wait`` seconds, its pages dealt to ``groups`` states: more of
    them spread a busier log.  That bounds a state by the pages and seconds of two slots.  A
    success also goes to the slot before its own, since it may answer an error there.  Pairs
    of errors and successes are never made.
    """
    status, page = F.col("status"), F.substring_index("endpoint", "?", 1)
    slot = F.floor(F.unix_seconds("event_time") / wait)
    failed = status.between(500, 599)
    judged = timely_lines(lines).where(failed | status.between(200, 399)).select(
        F.pmod(F.xxhash64(page), F.lit(groups)).alias("dealt"),
        F.explode(F.when(failed, F.array(slot)).otherwise(F.array(slot, slot - 1))).alias("slot"),
        page.alias("page"),
        F.unix_seconds("event_time").alias("second"),
        failed.alias("failed"),
        "event_time",
    )
    changes = judged.groupBy("dealt", "slot").applyInPandasWithState(
        _match_recoveries(wait), "page string, failed long, errors long, seconds long",
        "pages array<string>, failed array<long>, errors array<long>, good array<long>", "update", GroupStateTimeout.EventTimeTimeout,
    )
    seconds = F.when(F.col("seconds") >= 0, F.col("seconds"))
    return changes.select(
        "page", F.timestamp_seconds("failed").alias("failed_at"), "errors",
        F.timestamp_seconds(F.col("failed") + seconds).alias("recovered_at"), seconds.alias("seconds"),
    )


def stream_page_recoveries(
    spark: SparkSession, source: str, wait: int = 3600, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """How long visitors found each page broken; run again on the same checkpoint to go on."""
    output, checkpoint = stream_paths(spark, "page_recoveries", output, checkpoint)
    update_to_table(page_recoveries(log_lines(spark, source, max_files_per_trigger), wait), output, checkpoint, "page_recoveries")
    return latest_values(_updates(spark, output, "page string, failed_at timestamp, errors long, recovered_at timestamp, seconds long"), ["page", "failed_at"])


def _updates(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All changes written so far; an empty log has none."""
    return spark.read.schema(f"{schema}, batch_id int").parquet(output)


# ---- alerts on failing hosts ---------------------------------------------------------


class HostRuns:
    """A host's lines, second by second, behind the run that was open when they began."""

    def __init__(self, start: int, length: int, alerted: int, seconds: list[int], passed: list[bool], failed: list[int]):
        self.open = (start, length, alerted)
        self.lines = {t: (p, f) for t, p, f in zip(seconds, passed, failed, strict=True)}

    def add(self, seconds: np.ndarray, failing: np.ndarray) -> None:
        times, where = np.unique(seconds, return_inverse=True)
        bad = np.bincount(where, failing, len(times)).astype(int)
        good = np.bincount(where, ~failing, len(times)) > 0
        for t, p, f in zip(times.tolist(), good.tolist(), bad.tolist(), strict=True):
            old = self.lines.get(t, (False, 0))
            self.lines[t] = (old[0] or p, old[1] + f)

    def walk(self, failures: int, until: int | None = None) -> tuple[dict[int, int], tuple[int, int, int]]:
        """Alerts (first failure: time of the alert) and the run left open, up to ``until``."""
        start, length, alerted = self.open
        alerts = {start: alerted} if length >= failures else {}
        for t in sorted(self.lines):
            if until is not None and t >= until:
                break
            passed, failed = self.lines[t]
            if passed:  # at one instant, lines that don't fail come first
                start = length = alerted = 0
            if failed:
                start = start if length else t
                if length < failures <= length + failed:
                    alerted = alerts[start] = t
                length += failed
        return alerts, (start, length, alerted)

    def forget(self, before: int, failures: int) -> None:
        """Fold seconds that no further line can reach into the open run."""
        self.open = self.walk(failures, before)[1]
        self.lines = {t: v for t, v in self.lines.items() if t >= before}

    def state(self) -> tuple:
        times = sorted(self.lines)
        return (*self.open, times, [self.lines[t][0] for t in times], [self.lines[t][1] for t in times])


def _find_runs(failures: int):
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        host = HostRuns(*state.get) if state.exists else HostRuns(0, 0, 0, [], [], [])
        before = host.walk(failures)[0]
        if not state.hasTimedOut:
            rows = pd.concat(frames)
            host.add(rows["second"].to_numpy(), rows["failing"].to_numpy())
        now = host.walk(failures)[0]
        host.forget(state.getCurrentWatermarkMs() // 1000, failures)
        if host.lines or host.open[1]:
            state.update(host.state())
            if host.lines:
                state.setTimeoutTimestamp((max(host.lines) + 1) * 1000)
        elif state.exists:
            state.remove()  # its last line didn't fail, and no older one can follow
        changed = [(t, now.get(t)) for t in sorted(before.keys() | now.keys()) if before.get(t) != now.get(t)]
        if changed:
            first, alerted = zip(*changed, strict=True)
            yield pd.DataFrame({"host": key[0], "first": first, "alerted": pd.array(alerted, "Int64")})

    return run


def failing_hosts(lines: DataFrame, failures: int = 3, status_from: int = 400) -> DataFrame:
    """Changes to the alerts: one for each run of at least ``failures`` failing lines of a host.

    A line that was shipped twice counts once.  An alert is raised as soon as the run is long
    enough.  If a late line then splits or extends the run, the alert is withdrawn (its
    ``alerted_at`` becomes NULL) or corrected.
    """
    once = timely_lines(lines).where(F.col("status").isNotNull()).dropDuplicates(["line_id", "event_time"])
    judged = once.select("host", F.unix_seconds("event_time").alias("second"), (F.col("status") >= status_from).alias("failing"), "event_time")
    changes = judged.groupBy("host").applyInPandasWithState(
        _find_runs(failures), "host string, first long, alerted long",
        "start long, length long, alerted long, seconds array<long>, passed array<boolean>, failed array<long>",
        "append", GroupStateTimeout.EventTimeTimeout,
    )
    return changes.select("host", F.timestamp_seconds("first").alias("first_failed_at"), F.timestamp_seconds("alerted").alias("alerted_at"))


def stream_failing_hosts(
    spark: SparkSession, source: str, failures: int = 3, status_from: int = 400, output: str | None = None,
    checkpoint: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The alerts that stand, each once; run again on the same checkpoint to go on."""
    output, checkpoint = stream_paths(spark, "failing_hosts", output, checkpoint)
    changes = failing_hosts(log_lines(spark, source, max_files_per_trigger), failures, status_from)
    update_to_table(changes, output, checkpoint, "failing_hosts", mode="append")
    alerts = latest_values(_updates(spark, output, "host string, first_failed_at timestamp, alerted_at timestamp"), ["host", "first_failed_at"])
    return alerts.where("alerted_at is not null")


# ---- traffic without copies ----------------------------------------------------------


def stream_daily_traffic(
    spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Requests and bytes per UTC day, a line shipped twice counted once, and the extra copies.

    Two streams read the log: one drops copies, remembering a line as long as a copy can
    still come, and one counts all lines.  Both only keep a row per day besides.
    """
    output, checkpoint = stream_paths(spark, "daily_traffic", output, checkpoint)
    day = utc_day(F.unix_seconds("event_time")).alias("day")

    def lines() -> DataFrame:
        return timely_lines(log_lines(spark, source, max_files_per_trigger))

    once = lines().dropDuplicates(["line_id", "event_time"]).groupBy(day).agg(
        F.count(F.lit(1)).alias("requests"), F.count("content_size").alias("sized_requests"), F.sum("content_size").alias("bytes")
    )
    every = lines().groupBy(day).agg(F.count(F.lit(1)).alias("lines"))
    complete_to_table(once, f"{output}/once", f"{checkpoint}/once", "daily_requests")
    complete_to_table(every, f"{output}/every", f"{checkpoint}/every", "daily_lines")
    joined = current_table(spark, f"{output}/once").join(current_table(spark, f"{output}/every"), "day")
    return joined.select("day", "requests", "sized_requests", "bytes", (F.col("lines") - F.col("requests")).alias("extra_copies"))
