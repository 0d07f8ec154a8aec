"""Typing of the raw comma-separated purchase feed.

A line is split on commas; each field is trimmed of spaces, tabs and carriage
returns.  Fields 1-3 are customer, item and amount; further fields are ignored.
A field that is missing or not of the required shape becomes NULL, so no line
can fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters trimmed from both ends of every field (space, tab, carriage return).
FIELD_PADDING = " \t\r"

# An integer id: optional minus sign and digits.
INTEGER_SHAPE = r"^-?[0-9]+\z"

# An amount: optional minus sign, digits, optionally a point and 1 to 6 digits.
AMOUNT_SHAPE = r"^-?[0-9]+(\.[0-9]{1,6})?\z"

AMOUNT_TYPE = "decimal(38,6)"


def trim_field(c: Column) -> Column:
    return F.trim(c, F.lit(FIELD_PADDING))


def typed_integer(field: Column) -> Column:
    """The field as a 64-bit integer, NULL unless it is digits that fit."""
    return F.when(field.rlike(INTEGER_SHAPE), field.try_cast("bigint"))


def typed_amount(field: Column) -> Column:
    """The field as an exact decimal amount, NULL unless it has the amount shape."""
    return F.when(field.rlike(AMOUNT_SHAPE), field.try_cast(AMOUNT_TYPE))


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def parse_purchase_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One typed row per line: ``customer_id, item_id, amount, field_count``."""
    parts = _fields(F.col(line_col))
    return lines.select(
        typed_integer(trim_field(F.get(parts, 0))).alias("customer_id"),
        typed_integer(trim_field(F.get(parts, 1))).alias("item_id"),
        typed_amount(trim_field(F.get(parts, 2))).alias("amount"),
        F.size(parts).cast("int").alias("field_count"),
    )


def reject_reason(line: Column) -> Column:
    """The first reason a line cannot give customer, item and amount, else NULL.

    Reasons, in the order they are tested: ``empty`` (nothing but padding),
    ``short`` (fewer than three fields), ``bad_customer``, ``bad_item``,
    ``bad_amount``.
    """
    parts = _fields(line)
    customer = trim_field(F.get(parts, 0))
    item = trim_field(F.get(parts, 1))
    amount = trim_field(F.get(parts, 2))
    return (
        F.when(trim_field(line) == "", F.lit("empty"))
        .when(F.size(parts) < 3, F.lit("short"))
        .when(typed_integer(customer).isNull(), F.lit("bad_customer"))
        .when(typed_integer(item).isNull(), F.lit("bad_item"))
        .when(typed_amount(amount).isNull(), F.lit("bad_amount"))
    )
