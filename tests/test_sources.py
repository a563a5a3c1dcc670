import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklens.plans import people
from sparklens.sources import files


def write(path, name, data: bytes):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "wb") as fh:
        fh.write(data)


def test_headered_csv_with_bom_gives_clean_names(spark, workdir):
    write(workdir, "people.csv", "\ufeffid,name,age\n1,Ann,20\n2,,21\n3,\"\",22\n".encode("utf-8"))
    df = files.scan_csv_inferred(spark, workdir)
    assert df.columns == ["id", "name", "age"]
    rows = sorted(df.collect())
    assert [r["name"] for r in rows] == ["Ann", None, ""]
    assert dict(df.dtypes)["age"] == "int"


def test_latin1_pipe_file(spark, workdir):
    write(workdir, "items.txt", "1|Caf\xe9 (1999)|x\n2|Na\xefve|y\n".encode("latin-1"))
    schema = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType())])
    df = files.scan_csv(spark, workdir, schema, sep="|", encoding="ISO-8859-1")
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Café (1999)"), (2, "Naïve")]


def test_declared_leading_columns_drop_surplus_fields(spark, workdir):
    write(workdir, "r.tsv", b"1\t10\t5\t881250949\n2\t11\t\t881250950\n3\t12\tbad\t0\n")
    schema = "user_id long, movie_id long, rating int"
    df = files.scan_csv(spark, workdir, T._parse_datatype_string(schema), sep="\t")
    assert sorted(tuple(r) for r in df.collect()) == [(1, 10, 5), (2, 11, None), (3, 12, None)]


def test_text_lines_split_on_newline_only(spark, workdir):
    write(workdir, "t.txt", b"one\rstill one\n\ntwo\n")
    df = files.scan_text(spark, workdir)
    assert [r["value"] for r in df.collect()] == ["one\rstill one", "", "two"]


def test_inline_and_range(spark):
    assert files.range_table(spark, 5).agg(F.sum("id")).first()[0] == 10
    assert files.inline_table(spark, [(1, "a")], "k int, v string").count() == 1


def test_parse_fields_by_position(spark):
    lines = spark.createDataFrame([("0,Will,33,385",), ("1,Jean-Luc,x,2",), ("2|odd",)], "value string")
    df = files.parse_fields(lines, [(0, "id", "bigint"), (1, "name", "string"), (2, "age", "int")])
    assert [tuple(r) for r in df.collect()] == [(0, "Will", 33), (1, "Jean-Luc", None), (None, None, None)]
    piped = files.parse_fields(lines, [(1, "second", "string")], sep="|")
    assert [r.second for r in piped.collect()] == [None, None, "odd"]


def test_people_from_plain_lines(spark):
    # Lines made up for the test.
    lines = ["1,Ann,30,5", "2, \"Bo, 41 ,+7,extra", "3,Last, First,30,9", "x,,-1,99999999999", "", "4,Cy,3.5,1e3"]
    got = people.people_from_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert [tuple(r) for r in got.collect()] == [
        (1, "Ann", 30, 5), (2, ' "Bo', 41, 7), (3, "Last", None, 30), (None, "", -1, None), (None, "", None, None), (4, "Cy", None, None),
    ]
