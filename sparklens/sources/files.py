"""Readers for raw files: plain text, delimited text with declared or inferred types.

These are the entry points of jobs whose input arrives as files rather than
tables: one row per text line, headerless delimited lines with a declared
schema (surplus trailing fields are dropped), headered files whose types are
inferred, and files in a legacy single-byte encoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The reader's "null" text.  A character that never occurs in delimited text is
# used, so that an unquoted empty field reads as null while a quoted empty
# field ("") keeps the empty string.
NULL_TEXT = "\u0000"


def scan_text(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line, column ``value``.

    Lines are split on ``line_sep`` only, so a stray carriage return stays inside
    its line instead of starting a new one.
    """
    return spark.read.option("lineSep", line_sep).text(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    header: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Delimited lines read with a declared schema.

    The schema may cover only the leading fields of each line; later fields are
    dropped.  Quotes are honoured, surrounding spaces are kept, empty fields are
    null, a quoted empty field is the empty string, and unreadable values
    become null rather than failing the job.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("nullValue", NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def scan_csv_inferred(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    sampling_ratio: float = 1.0,
    text_columns: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """A headered delimited file: names from the header, types inferred from values.

    A UTF-8 byte-order mark before the first header name is removed by the reader.
    Empty fields follow ``scan_csv``.  Inference costs an extra pass over the
    sampled share of the input.

    ``text_columns`` stay text even where all values look like numbers.  With
    ``multi_line``, quoted values may hold line breaks; each file is then read by
    one task, so large inputs should come as many files.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", NULL_TEXT)
        .option("multiLine", multi_line)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    inferred = reader.option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path)
    if not text_columns:
        return inferred
    fields = [T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType) for f in inferred.schema]
    return reader.schema(T.StructType(fields)).csv(path)


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str
) -> DataFrame:
    """A small table from literal rows, for parameters such as a new user's ratings."""
    return spark.createDataFrame(list(rows), schema=schema)


def range_table(spark: SparkSession, n: int) -> DataFrame:
    """Integers 0 to n - 1 in column ``id``."""
    return spark.range(n)


def parse_fields(
    lines: DataFrame, fields: Sequence[tuple[int, str, str]], sep: str = ",", value: str = "value"
) -> DataFrame:
    """Split each line on ``sep`` (a literal, no quoting) and pick fields by position.

    ``fields`` lists (0-based position, output name, Spark type).  A missing
    field or a value that does not convert gives null instead of failing.
    """
    pattern = "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in sep)
    parts = F.split(F.col(value), pattern, -1)
    return lines.select(*[F.get(parts, pos).try_cast(typ).alias(name) for pos, name, typ in fields])
