"""Jobs over customer orders: all subtotals in one table, and trailing spend per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import CENTS, money_cents
from marquee.sources.tables import read_table

SPLITS = ("status", "priority", "month")


def order_totals(orders: DataFrame) -> DataFrame:
    """Number and value of orders by status, priority and month, with every subtotal.

    ``by_status``, ``by_priority`` and ``by_month`` tell a missing value from a subtotal.
    Orders are first summed by all three, so the other splits only add up these sums.
    """
    month = F.trunc(F.col("o_orderdate").cast("date"), "month")
    finest = orders.groupBy(F.col("o_orderstatus").alias("status"), F.col("o_orderpriority").alias("priority"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(money_cents(F.col("o_totalprice"))).alias("cents")
    )
    return finest.cube(*SPLITS).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in SPLITS], F.sum("n").alias("orders"), F.sum("cents").cast(CENTS).alias("total")
    ).select(*[f"by_{c}" for c in SPLITS], *SPLITS, "orders", "total")


def trailing_spend(orders: DataFrame, days: int = 28) -> DataFrame:
    """For each customer and day with orders: that day, the last ``days`` days, and the ``days`` before.

    Orders are summed per customer and day first, so a window holds at most one row per day.
    """
    daily = orders.where(F.col("o_orderdate").isNotNull()).groupBy(
        F.col("o_custkey").alias("customer_id"), F.col("o_orderdate").cast("date").alias("day")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum(money_cents(F.col("o_totalprice"))).alias("spent"))
    in_time = Window.partitionBy("customer_id").orderBy(F.unix_date("day"))
    return daily.select(
        "customer_id", "day", "orders", F.col("spent").cast(CENTS).alias("spent"),
        F.sum("spent").over(in_time.rangeBetween(1 - days, 0)).cast(CENTS).alias("trailing_spent"),
        F.sum("spent").over(in_time.rangeBetween(1 - 2 * days, -days)).cast(CENTS).alias("previous_spent"),
    )


def run_order_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    return order_totals(read_table(spark, folder, "orders"))


def run_customer_trailing_spend(spark: SparkSession, folder: str) -> DataFrame:
    return trailing_spend(read_table(spark, folder, "orders"))


# Shortest decimal form of a price, rounded half-up to cents.
_PRICE_SQL = "ROUND(CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(38,20)), 2)"

ORDER_TOTALS_REPORT_SQL = f"""
WITH o AS (SELECT o_orderstatus AS status, o_orderpriority AS priority, CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
                  {_PRICE_SQL} AS price FROM orders)
SELECT GROUPING(status) = 0 AS by_status, GROUPING(priority) = 0 AS by_priority, GROUPING(month) = 0 AS by_month,
       status, priority, month, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(price) AS DECIMAL(18,2)) AS total
FROM o GROUP BY CUBE (status, priority, month)
"""

CUSTOMER_TRAILING_SPEND_SQL = f"""
WITH d AS (SELECT o_custkey AS customer_id, CAST(o_orderdate AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS orders, SUM({_PRICE_SQL}) AS spent
           FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1, 2)
SELECT a.customer_id, a.day, a.orders, CAST(a.spent AS DECIMAL(18,2)) AS spent,
       CAST(SUM(b.spent) FILTER (WHERE b.day > a.day - 28) AS DECIMAL(18,2)) AS trailing_spent,
       CAST(SUM(b.spent) FILTER (WHERE b.day <= a.day - 28) AS DECIMAL(18,2)) AS previous_spent
FROM d a JOIN d b ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND b.day BETWEEN a.day - 55 AND a.day
GROUP BY a.customer_id, a.day, a.orders, a.spent
"""
