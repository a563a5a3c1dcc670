"""Small rules that several operators keep, on texts made up for the test."""

from pyspark.sql import functions as F

from sparklens.llm import language_id, repeated_text
from sparklens.llm.common import join_repeated
from tests.llm.test_corpus_operators import prose


def test_fractions_and_numerals_are_no_letters(spark):
    labelled = spark.createDataFrame([(prose(i, 20), "ab"[i % 2]) for i in range(40)], "text string, lang string")
    rows = [(0, "½ ²"), (1, "Ⅳ Ⅻ"), (2, "½ a")]
    found = language_id.identify(spark.createDataFrame(rows, "doc_id long, text string"), language_id.train(labelled)).collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {0, 1}


def test_unwanted_languages_go_and_missing_ones_are_filled_in(spark):
    other = lambda t: t.replace("a", "ø").replace("e", "å").replace("n", "ð")
    rows = [(i, prose(i, 40) if i % 2 else other(prose(i, 40)), None if i > 150 else "xy"[i % 2], "k") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    left = language_id.keep_identified(docs, wanted=["y"])
    found = left.collect()
    assert left.columns == docs.columns and all(r.lang_pred == "k" for r in found)
    assert sum(r.lang == "y" for r in found if r.doc_id > 150) > 20
    assert sum(r.doc_id % 2 for r in found) > 95 and sum(1 - r.doc_id % 2 for r in found) < 5


def test_columns_with_the_names_of_helpers_survive(spark):
    shared = prose(3, 60)
    rows = [(i, prose(10 + i, 5) + shared, "a", "b", "c") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _starts string, starts string, seed string")
    left = repeated_text.drop_repeats(docs)
    assert left.columns == docs.columns
    assert all((r._starts, r.starts, r.seed) == ("a", "b", "c") and len(r.text) < 80 for r in left.collect())


def test_rows_of_a_common_key_are_joined_once_each(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 50).alias("key"), "id")
    repeated = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low")).filter("n > 1")
    for task_rows in (10, 100_000):
        found = join_repeated(rows, repeated, ["key"], task_rows)
        assert found.columns == ["key", "id", "low"]
        assert found.count() == found.select("id").distinct().count() == 3000
