"""Declared schemas of the site's raw tables and a reader that enforces them.

Tables are Parquet, one table per ``<folder>/<name>.parquet`` (a file or a folder of
part files).  Reading with a declared schema keeps column types stable whatever
the files say, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GENRE_COLUMNS = [f"genre{k}" for k in range(1, 20)]

ACCESS_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_release_date", T.StringType()),
        T.StructField("link", T.StringType()),
    ]
    + [T.StructField(g, T.IntegerType()) for g in GENRE_COLUMNS]
)

MEMBERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("friends", T.IntegerType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("amount_spent", T.DoubleType()),
    ]
)

PURCHASE_LINES = T.StructType([T.StructField("line", T.StringType())])

HOUSE_SALES = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("transaction_date", T.DoubleType()),
        T.StructField("house_age", T.DoubleType()),
        T.StructField("distance_to_station", T.DoubleType()),
        T.StructField("convenience_stores", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampNTZType()),
        T.StructField("o_orderpriority", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "access_log": ACCESS_LOG,
    "ratings": RATINGS,
    "movies": MOVIES,
    "members": MEMBERS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "house_sales": HOUSE_SALES,
    "orders": ORDERS,
    "events": EVENTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared column types."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_path(path: str) -> str:
    """Turn a table path into a pattern a file stream source can watch.

    File stream sources watch folders or glob patterns.  Wrapping the last
    character in a one-character class keeps the match exact while making the
    path a pattern, so the same call works for a single Parquet file and for a
    folder of part files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(
    spark: SparkSession,
    source: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream of new rows.

    ``source`` is either a table folder of the usual layout (then ``name`` picks the
    table) or a landing folder / glob that new files arrive in (``name`` then only
    selects the schema).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
