"""Declared schemas of the project's tables and a reader that applies them.

Reading with a declared schema (instead of trusting file footers or inference)
pins every job's column types, and lets the Parquet scan prune columns and push
filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FRIENDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("friend_count", T.IntegerType()),
    ]
)

CUSTOMER_ORDERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("cost", T.DoubleType()),
    ]
)

WEATHER_READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

HERO_GRAPH = T.StructType([T.StructField("value", T.StringType())])

HERO_NAMES = T.StructType(
    [T.StructField("hero_id", T.LongType()), T.StructField("name", T.StringType())]
)

BOOK_LINES = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

ACCESS_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

REGRESSION_POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("x", T.DoubleType()),
    ]
)

HOUSE_SALES = T.StructType(
    [
        T.StructField("sale_no", T.LongType()),
        T.StructField("transaction_date", T.DoubleType()),
        T.StructField("house_age", T.DoubleType()),
        T.StructField("distance_to_station", T.DoubleType()),
        T.StructField("convenience_stores", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("price_per_area", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "friends": FRIENDS,
    "customer_orders": CUSTOMER_ORDERS,
    "weather_readings": WEATHER_READINGS,
    "ratings": RATINGS,
    "movies": MOVIES,
    "hero_graph": HERO_GRAPH,
    "hero_names": HERO_NAMES,
    "book_lines": BOOK_LINES,
    "access_log": ACCESS_LOG,
    "regression_points": REGRESSION_POINTS,
    "house_sales": HOUSE_SALES,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a table's Parquet file under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables from ``data_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))
