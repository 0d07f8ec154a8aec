from decimal import Decimal

import pytest
from pyspark.sql import types as T

from marquee.plans import spend
from tests.oracle import assert_same_rows

CASES = [
    (spend.run_customer_spend, spend.CUSTOMER_SPEND_SQL),
    (spend.run_lowest_spenders_head, spend.LOWEST_SPENDERS_HEAD_SQL),
    (spend.run_spend_customer_count, spend.SPEND_CUSTOMER_COUNT_SQL),
    (spend.run_top_spenders, spend.TOP_SPENDERS_SQL),
    (spend.run_spend_by_item, spend.SPEND_BY_ITEM_SQL),
    (spend.run_parse_purchase_lines, spend.PARSE_PURCHASE_LINES_SQL),
    (spend.run_purchase_line_rejects, spend.PURCHASE_LINE_REJECTS_SQL),
    (spend.run_customer_spend_from_lines, spend.CUSTOMER_SPEND_FROM_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_spend_hand_worked(spark):
    rows = [(1, 1, 10.10), (1, 2, 0.20), (2, 3, 10.30), (3, 4, 5.00), (4, 5, None), (5, 6, 1.005)]
    schema = T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("amount_spent", T.DoubleType()),
        ]
    )
    out = spend.customer_spend(spark.createDataFrame(rows, schema)).orderBy("position").collect()
    assert [(r.customer_id, r.total_spent, r.position) for r in out] == [
        (4, None, 1),
        (5, Decimal("1.01"), 2),
        (3, Decimal("5.00"), 3),
        (1, Decimal("10.30"), 4),
        (2, Decimal("10.30"), 5),
    ]


def test_purchase_line_shapes(spark):
    # Made-up feed lines covering each malformed shape.
    lines = [
        "5,7,12.50",
        " 6 , 8 ,1.5\r",
        "",
        "customer_id,item_id,amount",
        "9,10",
        "9,x,1.00",
        "9,10,N/A",
        "9,10,$12.00",
        "9,10,12.3O",
        "9,10,1.1234567",
        "-3,4,-2.000001,extra,fields",
        "99999999999999999999,1,1",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.reason for r in spend.purchase_line_rejects(df).collect()}
    assert got == {
        "": "empty",
        "customer_id,item_id,amount": "bad_customer",
        "9,10": "short",
        "9,x,1.00": "bad_item",
        "9,10,N/A": "bad_amount",
        "9,10,$12.00": "bad_amount",
        "9,10,12.3O": "bad_amount",
        "9,10,1.1234567": "bad_amount",
        "99999999999999999999,1,1": "bad_customer",
    }
    parsed = spend.parse_purchase_lines(df).collect()
    assert parsed[1].customer_id == 6 and parsed[1].amount == Decimal("1.5")
    assert parsed[2].field_count == 1
    assert parsed[10].amount == Decimal("-2.000001") and parsed[10].field_count == 5
