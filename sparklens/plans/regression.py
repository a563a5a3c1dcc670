"""Regression jobs: elastic-net least squares of label on x, a regression tree of
house price per area on three features, and prices against comparable sales.

The two models split rows by the md5 of their key (first hex digit 0-7 trains), so the
split is the same on every run and cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.functions.scalar import md5_half
from sparklens.operators import ml
from sparklens.operators.nearest import nearest_earlier
from sparklens.sources import files
from sparklens.sources.tables import read_table

HOUSE_FEATURES = ["house_age", "distance_to_station", "convenience_stores"]


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression points table."""
    return read_table(spark, data_dir, "regression_points")


def linear_regression_predictions_of(df: DataFrame) -> DataFrame:
    """Elastic-net fit on the md5 training half of ``df``; predictions for the held-out half."""
    known = df.filter(F.col("label").isNotNull() & F.col("x").isNotNull())
    data = ml.assemble_features(known, ["x"])
    train, test = ml.split_by_key(data, "point_id")
    model = ml.fit_linear_regression(train)
    return model.transform(test).select("point_id", "label", "prediction")


def linear_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training half, predict the held-out half."""
    return linear_regression_predictions_of(points(spark, data_dir))


def regression_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out row count and mean squared error of the elastic-net predictions."""
    return ml.mean_squared_error(linear_regression_predictions(spark, data_dir))


# The elastic-net fit for one standardised feature has a closed form
# (regularisation 0.3, L1 share 0.8): with correlation r and population
# deviations sx, sy over the training rows,
# slope = sign(r) * max(|r| - 0.24 / sy, 0) / (1 + 0.06 / sy) * sy / sx.
LINEAR_REGRESSION_PREDICTIONS_SQL = """
WITH known AS (
  SELECT point_id, label, x FROM regression_points WHERE label IS NOT NULL AND x IS NOT NULL
), train AS (
  SELECT * FROM known WHERE substr(md5(CAST(point_id AS VARCHAR)), 1, 1) IN ('0','1','2','3','4','5','6','7')
), s AS (
  SELECT corr(x, label) AS r, stddev_pop(x) AS sx, stddev_pop(label) AS sy,
         avg(x) AS mx, avg(label) AS my FROM train
), fit AS (
  SELECT sign(r) * greatest(abs(r) - 0.24 / sy, 0) / (1 + 0.06 / sy) * sy / sx AS slope, mx, my FROM s
)
SELECT k.point_id, k.label, (fit.my - fit.slope * fit.mx) + fit.slope * k.x AS prediction
FROM known k, fit
WHERE substr(md5(CAST(k.point_id AS VARCHAR)), 1, 1) NOT IN ('0','1','2','3','4','5','6','7')
"""

REGRESSION_MSE_SQL = (
    "WITH p AS (" + LINEAR_REGRESSION_PREDICTIONS_SQL + ") "
    "SELECT count(*) AS n, avg((label - prediction) * (label - prediction)) AS mse FROM p"
)


def house_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The house sales table."""
    return read_table(spark, data_dir, "house_sales")


def house_sales_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """House sales from a headered file (a byte-order mark is allowed); types inferred."""
    return files.scan_csv_inferred(spark, path)


def house_sales_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its md5-rule part, 'train' or 'test'."""
    df = house_sales(spark, data_dir)
    return df.withColumn("part", F.when(md5_half("sale_no"), "train").otherwise("test"))


HOUSE_SALES_SPLIT_SQL = """
SELECT *, CASE WHEN substr(md5(CAST(sale_no AS VARCHAR)), 1, 1) IN ('0','1','2','3','4','5','6','7')
               THEN 'train' ELSE 'test' END AS part
FROM house_sales
"""


def _tree_frames(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    typed = sales.select(
        F.col("sale_no").cast("bigint"),
        *[F.col(c).cast("double") for c in HOUSE_FEATURES],
        F.col("price_per_area").cast("double").alias("label"),
    ).filter(F.col("label").isNotNull())
    data = ml.assemble_features(typed, HOUSE_FEATURES)
    return ml.split_by_key(data, "sale_no")


def decision_tree_predictions_of(sales: DataFrame) -> DataFrame:
    """Regression tree on three features fitted to the training half; held-out predictions."""
    train, test = _tree_frames(sales)
    model = ml.fit_decision_tree(train)
    return model.transform(test).select("sale_no", "label", "prediction")


def decision_tree_mse_of(sales: DataFrame) -> DataFrame:
    """Held-out error of the tree, and of predicting the training mean label."""
    train, test = _tree_frames(sales)
    model = ml.fit_decision_tree(train)
    preds = model.transform(test)
    train_mean = train.agg(F.avg("label").alias("_m"))
    err = F.col("label") - F.col("prediction")
    base = F.col("label") - F.col("_m")
    return preds.crossJoin(F.broadcast(train_mean)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(base * base).alias("baseline_mse"),
    )


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out house-price predictions of the regression tree."""
    return decision_tree_predictions_of(house_sales(spark, data_dir))


def decision_tree_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the tree next to that of the training mean."""
    return decision_tree_mse_of(house_sales(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every sale's price against the median of the ``k`` nearest earlier sales with a price.

    Columns: sale_no, comparables (their number), farthest_m, expected_price and
    difference.  The last three are null without comparables, and the difference
    also where the sale has no price of its own.
    """
    sales = house_sales(spark, data_dir).select("sale_no", "transaction_date", "latitude", "longitude", "price_per_area")
    priced = sales.filter("price_per_area is not null")
    near = nearest_earlier(sales, priced, k, "sale_no", "transaction_date", "price_per_area")
    summed = near.groupBy("sale_no").agg(
        F.count(F.lit(1)).cast("int").alias("comparables"),
        F.max("metres").alias("farthest_m"),
        F.sort_array(F.collect_list("price_per_area")).alias("prices"),
    )
    middle = F.floor((F.col("comparables") - 1) / 2).cast("int"), F.floor(F.col("comparables") / 2).cast("int")
    expected = (F.get("prices", middle[0]) + F.get("prices", middle[1])) / 2
    judged = sales.join(summed.withColumn("expected_price", expected), "sale_no", "left")
    return judged.select(
        "sale_no",
        F.coalesce("comparables", F.lit(0)).alias("comparables"),
        "farthest_m",
        "expected_price",
        F.round(F.col("price_per_area") - F.col("expected_price"), 6).alias("difference"),
    )


COMPARABLE_SALES_SQL = """
WITH d AS (SELECT s.sale_no, c.sale_no AS other, c.transaction_date AS sold, c.price_per_area AS price,
                  CAST(round(12742000 * asin(least(1, sqrt(pow(sin(radians(c.latitude - s.latitude) / 2), 2)
                      + cos(radians(s.latitude)) * cos(radians(c.latitude))
                      * pow(sin(radians(c.longitude - s.longitude) / 2), 2))))) AS BIGINT) AS metres
           FROM house_sales s JOIN house_sales c
             ON c.transaction_date < s.transaction_date AND c.price_per_area IS NOT NULL),
     n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY sale_no ORDER BY metres, sold DESC, other) <= 5),
     e AS (SELECT sale_no, count(*) AS comparables, max(metres) AS farthest_m, median(price) AS expected_price
           FROM n GROUP BY sale_no)
SELECT sale_no, CAST(coalesce(comparables, 0) AS INT) AS comparables, farthest_m, expected_price,
       round(price_per_area - expected_price, 6) AS difference
FROM house_sales LEFT JOIN e USING (sale_no)
"""
