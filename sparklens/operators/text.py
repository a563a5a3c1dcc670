"""Word counting: explode tokens in the JVM and count them with a map-side combine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def token_counts(lines: DataFrame, tokens: Column, word_col: str = "word") -> DataFrame:
    """(word, n) over every token of every line."""
    words = lines.select(F.explode(tokens).alias(word_col))
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias("n"))


def vocabulary(lines: DataFrame, tokens: Column) -> DataFrame:
    """One row: lines, tokens (empty ones included), non-empty tokens, distinct non-empty words.

    The distinct count comes from the per-word counts, which are combined
    map-side, so no single task ever sees every token.
    """
    counts = token_counts(lines, tokens)
    token_stats = counts.agg(
        F.sum("n").alias("tokens"),
        F.sum(F.when(F.col("word") != "", F.col("n")).otherwise(F.lit(0))).alias("nonempty_tokens"),
        F.count_if(F.col("word") != "").alias("distinct_words"),
    )
    line_stats = lines.agg(F.count(F.lit(1)).alias("lines"))
    stats = line_stats.crossJoin(token_stats)
    return stats.select(
        "lines",
        F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.col("nonempty_tokens"), F.lit(0)).cast("bigint").alias("nonempty_tokens"),
        F.col("distinct_words").cast("bigint"),
    )
