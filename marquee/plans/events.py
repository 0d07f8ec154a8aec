"""Jobs over the site's event stream: what led to a purchase, and what the events carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json_fields import with_properties
from marquee.operators.carry import carry_forward
from marquee.session import scratch_path
from marquee.sources.tables import read_table

CONTACTS = ("click", "view")


def utc_instant(local: Column) -> Column:
    """The instant of a timestamp without time zone that is in UTC, whatever the session's zone."""
    since = local - F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    return F.expr("timestamp'1970-01-01 00:00:00Z'") + since


def purchase_attribution(events: DataFrame) -> DataFrame:
    """Each purchase with its user's last click or view before it.

    An as-of join in one pass: clicks, views and purchases go into one order by user and
    time, and each purchase takes the last contact before it there.  At one instant purchases
    come first, as a contact must be earlier.  Of several last contacts the one with the
    highest id counts, then a view before a click.
    """
    kind = F.col("event_type")
    used = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & kind.isin("purchase", *CONTACTS))
    contact = F.struct(
        F.col("user_id").alias("user"), F.col("event_id").alias("id"), kind.alias("type"), utc_instant(F.col("ts")).alias("at")
    )
    rows = used.select(
        "event_id", "user_id", "event_type", utc_instant(F.col("ts")).alias("at"), "value",
        F.when(kind.isin(*CONTACTS), contact).alias("contact"),
    )
    order = [F.col("user_id"), F.col("at"), F.col("contact").isNotNull(), F.col("event_id"), kind]
    found = carry_forward(rows, order, "contact", "last").where(kind == "purchase")
    own = F.when(F.col("last.user") == F.col("user_id"), F.col("last"))
    return found.select(
        "event_id", "user_id", F.col("at").alias("purchased_at"), F.col("value").alias("amount"),
        own["id"].alias("contact_id"), own["type"].alias("contact_type"), own["at"].alias("contact_at"),
    )


def typed_events(events: DataFrame) -> DataFrame:
    """Events with their JSON properties in typed columns, one map from property to value per type.

    ``integers`` holds what fits 64 bits, ``numbers`` every number as a double.  ``properties``
    lists all properties with their types, also nulls, objects and arrays.
    """
    read = with_properties(events, "props", "properties")

    def values(kinds: str, value: str) -> Column:
        return F.expr(
            f"map_from_entries(transform(filter(properties, p -> p.value_type in ({kinds}) and {value} is not null), "
            f"p -> struct(p.property, {value})))"
        )

    return read.select(
        *[c for c in events.columns if c != "props"],
        values("'string'", "p.text").alias("strings"),
        values("'integer'", "try_cast(p.text as bigint)").alias("integers"),
        values("'integer', 'number'", "p.number").alias("numbers"),
        values("'boolean'", "cast(p.text as boolean)").alias("booleans"),
        "properties",
    )


def property_report(typed: DataFrame) -> DataFrame:
    """How many events of each type have each property with each type of value, and its range."""
    each = typed.select("event_type", F.explode("properties").alias("p"))
    return each.groupBy("event_type", F.col("p.property").alias("property"), F.col("p.value_type").alias("value_type")).agg(
        F.count(F.lit(1)).alias("events"), F.min("p.number").alias("lowest"), F.max("p.number").alias("highest")
    )


def run_purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_attribution(read_table(spark, folder, "events"))


def run_event_props_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the events with typed properties as a table, and report what occurs in it."""
    output = output or scratch_path(spark, "typed_events")
    typed_events(read_table(spark, folder, "events")).write.mode("error").parquet(output)
    return property_report(spark.read.parquet(output))


PURCHASE_ATTRIBUTION_SQL = """
WITH e AS (SELECT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL),
c AS (SELECT user_id, ts, arg_max((event_id, event_type), (event_id, event_type)) AS c
      FROM e WHERE event_type IN ('click', 'view') GROUP BY user_id, ts)
SELECT p.event_id, p.user_id, p.ts AS purchased_at, p.value AS amount,
       c.c[1] AS contact_id, c.c[2] AS contact_type, c.ts AS contact_at
FROM (SELECT * FROM e WHERE event_type = 'purchase') p ASOF LEFT JOIN c ON p.user_id = c.user_id AND p.ts > c.ts
"""
