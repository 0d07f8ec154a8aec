import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.plans import housing, members
from tests.oracle import assert_same_rows

CASES = [
    (members.run_friends_by_age, members.FRIENDS_BY_AGE_SQL),
    (members.run_friends_by_age_unrounded, members.FRIENDS_BY_AGE_UNROUNDED_SQL),
    (members.run_members_quality_report, members.MEMBERS_QUALITY_REPORT_SQL),
    (housing.run_unit_price_by_stores, housing.UNIT_PRICE_BY_STORES_SQL),
    (housing.run_unit_price_by_month, housing.UNIT_PRICE_BY_MONTH_SQL),
    (housing.run_house_sales_quality_report, housing.HOUSE_SALES_QUALITY_REPORT_SQL),
    (housing.run_assemble_house_features, housing.ASSEMBLE_HOUSE_FEATURES_SQL),
    (housing.run_price_vs_neighbours, housing.PRICE_VS_NEIGHBOURS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_mean_rounds_half_up(spark):
    # Made-up members: seven with 1 friend and one with 2 average 1.125.
    rows = [(i, "m", 30, 1) for i in range(7)] + [(7, "m", 30, 2), (8, None, None, None)]
    df = spark.createDataFrame(rows, "user_id bigint, name string, age int, friends int")
    out = {r.age: r.friends_avg for r in members.friends_by_age(df).collect()}
    assert out == {30: 1.13, None: None}


def test_split_is_stable_and_balanced(spark, data_root):
    sales = housing.house_train_test_split(
        spark.read.parquet(f"{data_root}/sf0.1/house_sales.parquet")
    )
    sides = {r.side: r["count"] for r in sales.groupBy("side").count().collect()}
    total = sum(sides.values())
    assert total >= 10_000
    assert abs(sides["train"] / total - 0.5) <= 0.01
    per_id = sales.groupBy("sale_id").agg(F.countDistinct("side").alias("sides")).where("sides > 1")
    assert per_id.count() == 0


def test_tree_beats_mean(spark, data_root):
    # About 0.1% of labels are tenfold entry errors; with a few thousand rows the
    # handful of outliers decide both errors, so the comparison is made at sf0.1.
    err = housing.run_house_price_tree_error(spark, f"{data_root}/sf0.1").first()
    assert err.rmse < err.baseline_rmse
    assert abs(err.test_rows / 30_000 - 0.5) < 0.02


def test_predictions_are_leaf_values(spark, medium_folder):
    preds = housing.run_predict_unit_price(spark, medium_folder)
    assert preds.select("prediction").distinct().count() <= 32
    scored = housing.run_score_all_house_sales(spark, medium_folder)
    same = scored.groupBy("sale_id").agg(F.countDistinct("prediction").alias("n")).where("n > 1")
    assert same.count() == 0
    assert scored.select("prediction").distinct().count() <= 32


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_drivers_are_the_least_squares_fit(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = spark.read.parquet(f"{folder}/house_sales.parquet").select(*housing.FEATURES, housing.LABEL).dropna().toPandas()
    x, y = np.column_stack([np.ones(len(rows)), rows[housing.FEATURES]]), rows[housing.LABEL].to_numpy()
    fit, squares = np.linalg.lstsq(x, y, rcond=None)[:2]
    errors = np.sqrt(squares[0] / (len(y) - 4) * np.diag(np.linalg.inv(x.T @ x)))
    got = housing.run_price_drivers(spark, folder).collect()
    assert [r.term for r in got] == ["intercept", *housing.FEATURES]
    assert [r.coefficient for r in got] == pytest.approx(fit.tolist())
    assert [r.standard_error for r in got] == pytest.approx(errors.tolist())


def test_price_drivers_of_few_rows(spark):
    # Made-up sales: none, then two that differ in one feature only.
    schema = "house_age double, distance_to_station double, convenience_stores int, unit_price double"
    assert {r.coefficient for r in housing.price_drivers(spark.createDataFrame([], schema)).collect()} == {None}
    two = housing.price_drivers(spark.createDataFrame([(1.0, 5.0, 2, 10.0), (3.0, 5.0, 2, 20.0)], schema)).collect()
    assert two[1].coefficient == pytest.approx(5.0) and two[1].standard_error is None


def test_neighbours_at_shared_and_remote_positions(spark):
    # Made-up sales: thirty at one position, two across the date line, one at a pole.
    rows = [(i, 25.0, 121.5, float(i)) for i in range(30)] + [(40, 0.0, 179.9999, 7.0), (41, 0.0, -179.9999, 0.0), (42, 90.0, 0.0, 1.0)]
    sales = spark.createDataFrame(rows, "sale_id long, latitude double, longitude double, unit_price double")
    got = {r.sale_id: r for r in housing.price_vs_neighbours(sales.union(sales), k=1).collect()}
    assert len(got) == 33
    assert (got[0].local_price, got[0].reach_m) == (1.0, 0) and {got[i].local_price for i in range(1, 30)} == {0.0}
    assert (got[40].local_price, got[40].price_ratio, got[40].reach_m) == (0.0, None, 22)
    assert got[42].local_price == 0.0 and got[42].reach_m == round(6_371_000 * np.radians(65))
    alone = housing.price_vs_neighbours(sales.where("sale_id = 42")).collect()
    assert [tuple(r) for r in alone] == [(42, 1.0, None, None, None)]
