"""Results that must not depend on how the input is split, named or laid out."""

import pytest
from pyspark.sql import functions as F

from sparklens.operators.merge import merge_latest
from sparklens.operators.relational import lookup_with_default
from sparklens.plans import heroes, movies, people
from sparklens.sources import files
from sparklens.streaming import sources


def test_sample_is_the_same_for_other_splits(spark, sf001, workdir):
    df = spark.read.parquet(f"{sf001}/friends.parquet")
    df.repartition(7).write.parquet(f"{workdir}/friends.parquet")
    a, b = (sorted(map(str, people.sample_friends(spark, d).collect())) for d in (sf001, workdir))
    assert a == b and abs(len(a) / df.count() - 0.1) < 0.03


def test_names_keep_line_breaks_and_zeros(spark, workdir):
    with open(f"{workdir}/a.csv", "w") as f:
        f.write('id,name\n1,007\n2,"0\n1"\n')
    df = files.scan_csv_inferred(spark, f"{workdir}/a.csv", text_columns=("name",), multi_line=True)
    assert sorted(map(tuple, df.collect())) == [(1, "007"), (2, "0\n1")]


def test_one_name_for_each_key(spark):
    df = spark.createDataFrame([(1,), (2,)], "k long")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (1, None)], "k long, name string")
    assert sorted(map(tuple, lookup_with_default(df, dim, "k", "name", "?").collect())) == [(1, "b"), (2, "?")]


def test_another_number_of_buckets_is_refused(spark, workdir):
    rows = spark.range(50).select("id", F.lit(1).alias("v"), F.current_timestamp().alias("t"))
    merge_latest(spark, rows, f"{workdir}/t", ["id"], "t", "v", buckets=4, writers_per_bucket=2)
    with pytest.raises(ValueError, match="4 buckets"):
        merge_latest(spark, rows, f"{workdir}/t", ["id"], "t", "v", buckets=8)
    assert merge_latest(spark, rows.limit(6), f"{workdir}/t", ["id"], "t", "v", buckets=4).count() == 50


def test_log_stream_names_files_that_arrive_later(spark, workdir):
    import os

    os.mkdir(f"{workdir}/in")
    lines = sources.log_file_stream(spark, f"{workdir}/in")
    for folder, name in (("file_name=007", "x"), ("file_name=a%3Ab+c", "y"), ("", "plain.log")):
        os.makedirs(f"{workdir}/in/{folder}", exist_ok=True)
        with open(f"{workdir}/in/{folder}/{name}", "w") as f:
            f.write("line\n")
    query = lines.writeStream.format("memory").queryName("named_files").option("checkpointLocation", f"{workdir}/c").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {r.file_name for r in spark.table("named_files").collect()} == {"007", "a:b+c", "plain.log"}


def test_recommendations_for_another_new_user(spark, sf001):
    found = movies.als_new_user_recommendations(spark, sf001, new_user_id=-5).collect()
    assert len(found) == 10 and {r.user_id for r in found} == {-5}


def test_hub_searches_agree(spark, tiny):
    far = {r.id: r.distance for r in heroes.hub_distances(spark, tiny).collect()}
    row = heroes.hub_separation(spark, tiny).first()
    assert far[row.source] == 0 and far.get(row.target, -1) == row.distance
    assert heroes.hub_round_status(spark, tiny).count() >= 1
