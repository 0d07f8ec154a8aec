"""Parsing of web server access lines (Common / Combined Log Format).

Each field comes from the leftmost match of its own pattern, so a line that is
partly broken still yields the fields that can be found.  A miss gives ``''`` for
text fields and NULL for numbers and the event time; no line is ever dropped.
The same expressions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log field patterns (Java regular expressions); group 1 is the field, except for the
# request pattern whose groups 1-3 are method, endpoint and protocol.
HOST_PATTERN = r"^(\S+)\s"
TIMESTAMP_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
# The optional part keeps the search linear on long paths without a closing quote.
REQUEST_PATTERN = r"\"(\S+)\s(\S+)(?:\s+(\S*))?\""
STATUS_PATTERN = r"\s(\d{3})\s"
CONTENT_SIZE_PATTERN = r"\s(\d+)$"

# Layout of the bracketed timestamp, including its UTC offset.
TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

PARSED_COLUMNS = [
    "file_name",
    "host",
    "timestamp",
    "method",
    "endpoint",
    "protocol",
    "status",
    "content_size",
    "event_time",
]


def event_time(timestamp: Column) -> Column:
    """The bracketed timestamp as a UTC instant, NULL if it does not parse."""
    return F.try_to_timestamp(timestamp, F.lit(TIMESTAMP_FORMAT))


def parse_fields(value: Column) -> list[Column]:
    """Column expressions for every parsed field of a raw line."""
    ts = F.regexp_extract(value, TIMESTAMP_PATTERN, 1)
    return [
        F.regexp_extract(value, HOST_PATTERN, 1).alias("host"),
        ts.alias("timestamp"),
        F.regexp_extract(value, REQUEST_PATTERN, 1).alias("method"),
        F.regexp_extract(value, REQUEST_PATTERN, 2).alias("endpoint"),
        F.regexp_extract(value, REQUEST_PATTERN, 3).alias("protocol"),
        F.regexp_extract(value, STATUS_PATTERN, 1).try_cast("int").alias("status"),
        F.regexp_extract(value, CONTENT_SIZE_PATTERN, 1).try_cast("int").alias("content_size"),
        event_time(ts).alias("event_time"),
    ]


def parse_access_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed access-log rows, one per input row; extra input columns are kept."""
    keep = [F.col(c) for c in lines.columns if c != value_col]
    return lines.select(*keep, *parse_fields(F.col(value_col)))


# The hourly file a line was shipped in ends in access-YYYY-MM-DD-HH.log.
FILE_HOUR_PATTERN = r"access-(\d{4}-\d{2}-\d{2}-\d{2})\.log$"


def file_hour(file_name: Column) -> Column:
    """Start of the UTC hour a shipped log file stands for."""
    stamp = F.regexp_extract(file_name, FILE_HOUR_PATTERN, 1)
    return F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit("yyyy-MM-dd-HH Z"))


def utc_hour(instant: Column) -> Column:
    """Start of the UTC hour of an instant, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def utc_day(epoch_seconds: Column) -> Column:
    """UTC date of a time in epoch seconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))
