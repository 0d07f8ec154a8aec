"""Housing feed: price statistics, the quality report, and the unit-price tree.

The model jobs keep to MLlib: ``VectorAssembler`` packs the three features and
``DecisionTreeRegressor`` (default depth 5, 32 bins, variance impurity, fixed
seed) learns the price.  Rows are split into train and test halves by a hash of
``sale_id``, which is the same on every run and partitioning, and copies of a
sale always fall on the same side.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numeric import exact_decimal, round_ratio_half_up
from marquee.operators.places import nearest_neighbours
from marquee.operators.quality import count_checks, repeated_rows
from marquee.session import scratch_path
from marquee.sources.tables import read_table

FEATURES = ["house_age", "distance_to_station", "convenience_stores"]
LABEL = "unit_price"
TREE_SEED = 42
SPLIT_SEED = 42


# ---- statistics ---------------------------------------------------------------------


def unit_price_by_stores(sales: DataFrame, places: int = 2) -> DataFrame:
    """Sales and exact half-up rounded mean price per store count."""
    sums = sales.groupBy("convenience_stores").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(exact_decimal(F.col(LABEL))).alias("_sum"),
        F.count(LABEL).alias("_n"),
    )
    mean = round_ratio_half_up(F.col("_sum"), F.col("_n"), places, scale=9)
    return sums.select("convenience_stores", "sales", mean.alias("mean_price"))


def unit_price_by_month(sales: DataFrame) -> DataFrame:
    """Sales and unrounded mean price per transaction month (a fractional year)."""
    return sales.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("sales"), F.avg(LABEL).cast("double").alias("mean_price")
    )



def _any_null(cols: list[str]) -> Column:
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def house_sales_quality_report(sales: DataFrame) -> DataFrame:
    """Rows unusable for price training, by reason, and repeated rows."""
    counts = count_checks(
        sales,
        {
            "rows": F.lit(True),
            "null_feature": _any_null(FEATURES),
            "null_label": F.col(LABEL).isNull(),
            "usable": ~_any_null(FEATURES + [LABEL]),
        },
    )
    return counts.unionByName(repeated_rows(sales))


# ---- features, split and model ------------------------------------------------------


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def with_complete_features(sales: DataFrame) -> DataFrame:
    return sales.where(~_any_null(FEATURES))


def usable_sales(sales: DataFrame) -> DataFrame:
    return sales.where(~_any_null(FEATURES + [LABEL]))


def assemble_house_features(sales: DataFrame) -> DataFrame:
    """``sale_id, features array<double>, label`` for rows with all three features."""
    vec = assembler().transform(with_complete_features(sales))
    return vec.select("sale_id", vector_to_array("features").alias("features"), F.col(LABEL).alias("label"))


def split_side(sale_id: Column, train_percent: int = 50) -> Column:
    """'train' or 'test' from a hash of the sale id alone."""
    bucket = F.pmod(F.xxhash64(sale_id, F.lit(SPLIT_SEED)), F.lit(100))
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def house_train_test_split(sales: DataFrame) -> DataFrame:
    """Every usable row once, with its side."""
    return usable_sales(sales).select("sale_id", split_side(F.col("sale_id")).alias("side"))


def training_rows(sales: DataFrame) -> DataFrame:
    return usable_sales(sales).where(split_side(F.col("sale_id")) == "train")


def test_rows(sales: DataFrame) -> DataFrame:
    return usable_sales(sales).where(split_side(F.col("sale_id")) == "test")


def fit_tree(train: DataFrame, seed: int = TREE_SEED) -> DecisionTreeRegressionModel:
    """Fit a default regression tree on already usable training rows."""
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, seed=seed)
    return tree.fit(assembler().transform(train))


def score(model: DecisionTreeRegressionModel, rows: DataFrame, places: int = 2) -> DataFrame:
    """``sale_id, unit_price, prediction`` with the prediction rounded half-up."""
    scored = model.transform(assembler().transform(rows))
    return scored.select("sale_id", LABEL, F.round("prediction", places).alias("prediction"))


def trained_tree(sales: DataFrame) -> DecisionTreeRegressionModel:
    """The tree fitted on the training half."""
    return fit_tree(training_rows(sales))


def predict_unit_price(sales: DataFrame, model: DecisionTreeRegressionModel | None = None) -> DataFrame:
    return score(model or trained_tree(sales), test_rows(sales))


def tree_error(sales: DataFrame, model: DecisionTreeRegressionModel | None = None) -> DataFrame:
    """Held-out RMSE of the tree and of predicting the training mean."""
    train = training_rows(sales)
    model = model or trained_tree(sales)
    # One scalar: the constant predictor the tree is compared against.
    train_mean = train.agg(F.avg(LABEL)).first()[0]
    scored = model.transform(assembler().transform(test_rows(sales)))
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(train_mean) - F.col(LABEL), 2))).alias("baseline_rmse"),
    )


def score_all_house_sales(sales: DataFrame, model: DecisionTreeRegressionModel | None = None) -> DataFrame:
    """Apply the tree trained on the training half to every row with complete features."""
    return score(model or trained_tree(sales), with_complete_features(sales))


def describe_tree(model: DecisionTreeRegressionModel, path: str, train_rows: int) -> list[tuple]:
    return [
        (
            path,
            int(model.depth),
            int(model.numNodes),
            ",".join(FEATURES),
            [float(x) for x in model.featureImportances.toArray()],
            int(train_rows),
        )
    ]


def price_vs_neighbours(sales: DataFrame, k: int = 10) -> DataFrame:
    """Each sale's price beside the median of its ``k`` nearest sales, to find entry errors.

    Copies of a sale count once; sales without a position or price are left out.
    """
    points = (
        sales.select(F.col("sale_id").alias("id"), "latitude", "longitude", F.col(LABEL).alias("value"))
        .dropna()
        .dropDuplicates(["id"])
    )
    near = nearest_neighbours(points, k)
    prices, n = F.array_sort("near.value"), F.size("near")
    median = (F.get(prices, F.floor((n - 1) / 2).cast("int")) + F.get(prices, F.floor(n / 2).cast("int"))) / 2
    return near.select("id", "value", median.alias("local_price"), F.array_max("near.metres").alias("reach_m")).select(
        F.col("id").alias("sale_id"),
        F.col("value").alias(LABEL),
        "local_price",
        (F.col("value") / F.nullif("local_price", F.lit(0.0))).alias("price_ratio"),
        "reach_m",
    )


def price_drivers(sales: DataFrame) -> DataFrame:
    """Least-squares effect of each feature on the unit price, with its standard error.

    One aggregate gathers means and covariances; what is solved is a system of three
    equations.  Centred sums keep it exact for features of very different size.  With no
    more rows than terms the standard errors are NULL, and without rows everything is.
    """
    columns = [*FEATURES, LABEL]
    pairs = [(a, b) for a in columns for b in columns]
    found = usable_sales(sales).agg(
        F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.covar_pop(F.col(a), F.col(b)) for a, b in pairs]
    ).first()
    n, terms = found[0], ["intercept", *FEATURES]
    slopes, errors = [None] * len(terms), [None] * len(terms)
    if n:
        means = np.array(found[1 : 1 + len(columns)], dtype=float)
        spread = np.array(found[1 + len(columns) :], dtype=float).reshape(len(columns), -1)
        inverse = np.linalg.pinv(spread[:-1, :-1], hermitian=True)
        effects = inverse @ spread[:-1, -1]
        slopes = [float(means[-1] - effects @ means[:-1]), *effects.tolist()]
        if n > len(terms):
            variance = n * max(spread[-1, -1] - effects @ spread[:-1, -1], 0) / (n - len(terms))
            of_mean = 1 + means[:-1] @ inverse @ means[:-1]
            errors = np.sqrt(variance / n * np.array([of_mean, *np.diag(inverse)])).tolist()
    return sales.sparkSession.createDataFrame(
        list(zip(terms, slopes, errors, strict=True)), "term string, coefficient double, standard_error double"
    )


# ---- jobs ----------------------------------------------------------------------------


def run_unit_price_by_stores(spark: SparkSession, folder: str) -> DataFrame:
    return unit_price_by_stores(read_table(spark, folder, "house_sales"))


def run_unit_price_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return unit_price_by_month(read_table(spark, folder, "house_sales"))


def run_house_sales_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return house_sales_quality_report(read_table(spark, folder, "house_sales"))


def run_assemble_house_features(spark: SparkSession, folder: str) -> DataFrame:
    return assemble_house_features(read_table(spark, folder, "house_sales"))


def run_house_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return house_train_test_split(read_table(spark, folder, "house_sales"))


def run_predict_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return predict_unit_price(read_table(spark, folder, "house_sales"))


def run_house_price_tree_error(spark: SparkSession, folder: str) -> DataFrame:
    return tree_error(read_table(spark, folder, "house_sales"))


def run_score_all_house_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the priced table and return it."""
    output = output or scratch_path(spark, "house_sales_scored")
    sales = read_table(spark, folder, "house_sales")
    score_all_house_sales(sales).write.mode("error").parquet(output)
    return spark.read.parquet(output)


def run_house_price_tree_model(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit the tree, save it for later scoring, and describe what was saved."""
    sales = read_table(spark, folder, "house_sales")
    train = training_rows(sales)
    model = trained_tree(sales)
    output = output or scratch_path(spark, "models", "unit_price_tree")
    model.write().save(output)
    return spark.createDataFrame(
        describe_tree(model, output, train.count()),
        "model_path string, depth int, nodes int, features string, feature_importances array<double>, train_rows bigint",
    )


def run_price_vs_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return price_vs_neighbours(read_table(spark, folder, "house_sales"))


def run_price_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return price_drivers(read_table(spark, folder, "house_sales"))


def load_tree(path: str) -> DecisionTreeRegressionModel:
    return DecisionTreeRegressionModel.load(path)


# ---- reference SQL (DuckDB) ---------------------------------------------------------

UNIT_PRICE_BY_STORES_SQL = """
SELECT convenience_stores, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(ROUND(SUM(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,9))) / COUNT(unit_price), 2) AS DOUBLE) AS mean_price
FROM house_sales GROUP BY convenience_stores
"""

UNIT_PRICE_BY_MONTH_SQL = """
SELECT transaction_date, CAST(COUNT(*) AS BIGINT) AS sales, AVG(unit_price) AS mean_price
FROM house_sales GROUP BY transaction_date
"""

HOUSE_SALES_QUALITY_REPORT_SQL = """
SELECT 'rows' AS check_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM house_sales
UNION ALL SELECT 'null_feature', COUNT(*) FILTER (WHERE house_age IS NULL OR distance_to_station IS NULL
                                                 OR convenience_stores IS NULL) FROM house_sales
UNION ALL SELECT 'null_label', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM house_sales
UNION ALL SELECT 'usable', COUNT(*) FILTER (WHERE house_age IS NOT NULL AND distance_to_station IS NOT NULL
                                           AND convenience_stores IS NOT NULL AND unit_price IS NOT NULL) FROM house_sales
UNION ALL SELECT 'repeated_row', (SELECT COUNT(*) FROM house_sales)
                               - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM house_sales) d)
"""

ASSEMBLE_HOUSE_FEATURES_SQL = """
SELECT sale_id, [house_age, distance_to_station, CAST(convenience_stores AS DOUBLE)] AS features,
       unit_price AS label
FROM house_sales
WHERE house_age IS NOT NULL AND distance_to_station IS NOT NULL AND convenience_stores IS NOT NULL
"""

PRICE_VS_NEIGHBOURS_SQL = """
WITH s AS (
  SELECT DISTINCT sale_id, unit_price, radians(latitude) AS lat, radians(longitude) AS lon
  FROM house_sales WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND unit_price IS NOT NULL),
pairs AS (
  SELECT a.sale_id, b.sale_id AS other, b.unit_price,
         CAST(ROUND(2 * 6371000 * asin(LEAST(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
              + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))))) AS BIGINT) AS metres
  FROM s a JOIN s b ON a.sale_id <> b.sale_id),
near AS (
  SELECT sale_id, median(unit_price) AS local_price, MAX(metres) AS reach_m
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY metres, other) AS place FROM pairs) p
  WHERE place <= 10 GROUP BY sale_id)
SELECT s.sale_id, s.unit_price, n.local_price, s.unit_price / NULLIF(n.local_price, 0) AS price_ratio, n.reach_m
FROM s LEFT JOIN near n USING (sale_id)
"""
