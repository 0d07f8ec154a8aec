"""Shop spend: totals per customer and per item, from typed purchases or the raw feed.

Money is summed as exact decimals: every amount is rounded half-up to cents from
its shortest decimal form, then summed, so no total drifts.  All aggregates are
partial-then-final hash aggregates, so a customer holding a large share of the
rows is combined inside every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numeric import money_cents
from marquee.functions.text_fields import parse_purchase_fields, reject_reason
from marquee.operators.ranking import top_k, with_position
from marquee.session import scratch_path
from marquee.sources.tables import read_table


def customer_totals(purchases: DataFrame) -> DataFrame:
    """``customer_id, total_spent decimal(18,2)``; a NULL customer is one group."""
    return purchases.groupBy("customer_id").agg(
        F.sum(money_cents(F.col("amount_spent"))).cast("decimal(18,2)").alias("total_spent")
    )


def spend_ascending() -> list:
    """Total ascending, NULL first, ties by customer ascending, NULL first."""
    return [F.col("total_spent").asc_nulls_first(), F.col("customer_id").asc_nulls_first()]


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Total per customer with its place in ascending order of total."""
    ranked = with_position(customer_totals(purchases), spend_ascending())
    return ranked.withColumn("position", F.col("position").cast("int"))


def lowest_spenders_head(purchases: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the ascending spend ranking."""
    head = top_k(customer_totals(purchases), spend_ascending(), n, rank_name="position")
    return head.select("customer_id", "total_spent", "position")


def spend_customer_count(purchases: DataFrame) -> DataFrame:
    """Number of customer groups (NULL counts as one)."""
    return purchases.groupBy("customer_id").agg(F.lit(1).alias("_g")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def top_spenders(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total; NULL totals are never ranked."""
    totals = customer_totals(purchases).where(F.col("total_spent").isNotNull())
    order = [F.col("total_spent").desc(), F.col("customer_id").asc_nulls_last()]
    return top_k(totals, order, k).select("rank", "customer_id", "total_spent")


def spend_by_item(purchases: DataFrame) -> DataFrame:
    """Purchase count and total per item; a NULL item is one group."""
    return purchases.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(money_cents(F.col("amount_spent"))).cast("decimal(18,2)").alias("total_spent"),
    )


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of the raw feed, one row per line, never failing."""
    return parse_purchase_fields(lines)


def purchase_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot give customer, item and amount, with the first reason."""
    return lines.select("line", reject_reason(F.col("line")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def customer_spend_from_lines(lines: DataFrame) -> DataFrame:
    """Unrounded exact spend per parsed customer, ascending, with positions."""
    parsed = parse_purchase_fields(lines)
    totals = parsed.groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(38,6)").alias("total_spent")
    )
    ranked = with_position(totals, spend_ascending())
    return ranked.withColumn("position", F.col("position").cast("int"))


# ---- jobs over a folder of tables -------------------------------------------------


def run_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return customer_spend(read_table(spark, folder, "purchases"))


def run_lowest_spenders_head(spark: SparkSession, folder: str) -> DataFrame:
    return lowest_spenders_head(read_table(spark, folder, "purchases"))


def run_spend_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return spend_customer_count(read_table(spark, folder, "purchases"))


def run_top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    return top_spenders(read_table(spark, folder, "purchases"))


def run_spend_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return spend_by_item(read_table(spark, folder, "purchases"))


def run_parse_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_purchase_lines(read_table(spark, folder, "purchase_lines"))


def run_purchase_line_rejects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the rejected lines to a quarantine table and return it."""
    output = output or scratch_path(spark, "quarantine", "purchase_lines")
    purchase_line_rejects(read_table(spark, folder, "purchase_lines")).write.mode("error").parquet(output)
    return spark.read.parquet(output)


def run_customer_spend_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    return customer_spend_from_lines(read_table(spark, folder, "purchase_lines"))


# ---- reference SQL (DuckDB, tables registered as views under their names) ----------

# Shortest decimal form of a double, rounded half-up to cents.
_CENTS_SQL = "ROUND(CAST(CAST(amount_spent AS VARCHAR) AS DECIMAL(38,20)), 2)"

CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, CAST(SUM({_CENTS_SQL}) AS DECIMAL(18,2)) AS total_spent
FROM purchases GROUP BY customer_id
"""

CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, total_spent,
       CAST(row_number() OVER (ORDER BY total_spent ASC NULLS FIRST,
                               customer_id ASC NULLS FIRST) AS INTEGER) AS position
FROM ({CUSTOMER_TOTALS_SQL}) t
"""

LOWEST_SPENDERS_HEAD_SQL = f"SELECT * FROM ({CUSTOMER_SPEND_SQL}) s WHERE position <= 20"

SPEND_CUSTOMER_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS customers FROM (SELECT DISTINCT customer_id FROM purchases) d
"""

TOP_SPENDERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
         customer_id, total_spent
  FROM ({CUSTOMER_TOTALS_SQL}) t WHERE total_spent IS NOT NULL) r
WHERE rank <= 10
"""

SPEND_BY_ITEM_SQL = f"""
SELECT item_id, CAST(COUNT(*) AS BIGINT) AS purchases,
       CAST(SUM({_CENTS_SQL}) AS DECIMAL(18,2)) AS total_spent
FROM purchases GROUP BY item_id
"""

# Fields of the raw feed: split on commas, trimmed of spaces, tabs and carriage returns.
_FIELD_SQL = "trim(coalesce(string_split(line, ',')[{i}], ''), ' \t\r')"
_HAS_FIELD_SQL = "len(string_split(line, ',')) >= {i}"


def _int_field_sql(i: int) -> str:
    f = _FIELD_SQL.format(i=i)
    return (
        f"CASE WHEN {_HAS_FIELD_SQL.format(i=i)} AND regexp_full_match({f}, '-?[0-9]+') "
        f"THEN TRY_CAST({f} AS BIGINT) END"
    )


def _amount_field_sql(i: int) -> str:
    f = _FIELD_SQL.format(i=i)
    return (
        f"CASE WHEN {_HAS_FIELD_SQL.format(i=i)} AND regexp_full_match({f}, '-?[0-9]+(\\.[0-9]{{1,6}})?') "
        f"THEN TRY_CAST({f} AS DECIMAL(38,6)) END"
    )


PARSE_PURCHASE_LINES_SQL = f"""
SELECT {_int_field_sql(1)} AS customer_id,
       {_int_field_sql(2)} AS item_id,
       {_amount_field_sql(3)} AS amount,
       CAST(len(string_split(line, ',')) AS INTEGER) AS field_count
FROM purchase_lines
"""

PURCHASE_LINE_REJECTS_SQL = f"""
SELECT line, reason FROM (
  SELECT line,
    CASE WHEN trim(line, ' \t\r') = '' THEN 'empty'
         WHEN len(string_split(line, ',')) < 3 THEN 'short'
         WHEN ({_int_field_sql(1)}) IS NULL THEN 'bad_customer'
         WHEN ({_int_field_sql(2)}) IS NULL THEN 'bad_item'
         WHEN ({_amount_field_sql(3)}) IS NULL THEN 'bad_amount'
    END AS reason
  FROM purchase_lines) r
WHERE reason IS NOT NULL
"""

CUSTOMER_SPEND_FROM_LINES_SQL = f"""
SELECT customer_id, total_spent,
       CAST(row_number() OVER (ORDER BY total_spent ASC NULLS FIRST,
                               customer_id ASC NULLS FIRST) AS INTEGER) AS position
FROM (SELECT customer_id, CAST(SUM(amount) AS DECIMAL(38,6)) AS total_spent
      FROM ({PARSE_PURCHASE_LINES_SQL}) p GROUP BY customer_id) t
"""
