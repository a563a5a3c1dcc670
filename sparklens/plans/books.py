"""Word counts of book text under four tokenizers, and vocabulary figures.

* whitespace: runs of non-White_Space characters, case and punctuation kept;
* boundary: lower-cased text cut at word boundaries, separator runs included;
* unicode: lower-cased text split on non-word runs, empty pieces counted;
* ascii: split on anything but ASCII letters, digits and underscore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklens.functions.text import (
    ascii_tokens,
    boundary_tokens,
    unicode_tokens,
    whitespace_tokens,
)
from sparklens.operators.ranking import global_row_number
from sparklens.operators.text import token_counts, vocabulary
from sparklens.sources import files
from sparklens.sources.tables import read_table


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every book line (one column, ``value``)."""
    return read_table(spark, data_dir, "book_lines").select("value")


def word_counts_whitespace_of(lines: DataFrame) -> DataFrame:
    """(word, n) over runs of non-whitespace characters of ``lines.value``."""
    return token_counts(lines, whitespace_tokens("value"))


def word_counts_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the book text split on Unicode whitespace, case and punctuation kept."""
    return word_counts_whitespace_of(book_lines(spark, data_dir))


def word_counts_whitespace_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Whitespace word counts of a text file read one row per line."""
    return word_counts_whitespace_of(files.scan_text(spark, path))


def word_counts_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of lower-cased word runs, separator runs and boundary empty tokens."""
    return token_counts(book_lines(spark, data_dir), boundary_tokens("value"))


def word_counts_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of lower-cased pieces between non-word runs, empty pieces included."""
    return token_counts(book_lines(spark, data_dir), unicode_tokens("value"))


def word_counts_rarest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unicode word counts ranked from rarest to commonest, ties by word."""
    counts = word_counts_unicode(spark, data_dir)
    ranked = global_row_number(counts, [F.col("n").asc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("bigint"), "word", "n")


def word_counts_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased ASCII word counts, commonest first, ties by word."""
    counts = token_counts(book_lines(spark, data_dir), ascii_tokens("value"))
    return counts.orderBy(F.col("n").desc(), F.col("word").asc())


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, tokens, non-empty tokens and distinct words of the book text (Unicode tokenizer)."""
    return vocabulary(book_lines(spark, data_dir), unicode_tokens("value"))


# ASCII tokens are the same in every regex dialect, so this count is stated in SQL.
WORD_COUNTS_ASCII_SQL = """
WITH pieces AS (
  SELECT unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+')) AS w FROM book_lines
)
SELECT lower(w) AS word, count(*) AS n
FROM pieces
WHERE w <> ''
GROUP BY lower(w)
ORDER BY n DESC, word
"""

# Reference SQL (DuckDB dialect) for the Unicode tokenizers.  DuckDB's lower()
# is the simple per-character mapping and its split keeps empty pieces.
UNICODE_TOKENS_CTE = r"""
WITH tok AS (
  SELECT unnest(regexp_split_to_array(lower(value), '[^\p{L}\p{N}_]+')) AS word FROM book_lines
)
"""
WORD_COUNTS_UNICODE_SQL = UNICODE_TOKENS_CTE + "SELECT word, count(*) AS n FROM tok GROUP BY word"
WORD_COUNTS_RAREST_FIRST_SQL = UNICODE_TOKENS_CTE + """
, c AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT row_number() OVER (ORDER BY n, word) AS rank, word, n FROM c
"""
VOCABULARY_STATS_SQL = UNICODE_TOKENS_CTE + """
SELECT (SELECT count(*) FROM book_lines) AS lines, count(*) AS tokens,
       count(*) FILTER (WHERE word <> '') AS nonempty_tokens,
       count(DISTINCT word) FILTER (WHERE word <> '') AS distinct_words
FROM tok
"""
WORD_COUNTS_BOUNDARY_SQL = r"""
WITH l AS (SELECT lower(value) AS s FROM book_lines),
tok AS (
  SELECT unnest(regexp_extract_all(s, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')) AS word FROM l
  UNION ALL SELECT '' FROM l WHERE regexp_matches(s, '^[\p{L}\p{N}_]')
  UNION ALL SELECT '' FROM l WHERE regexp_matches(s, '[\p{L}\p{N}_]$')
  UNION ALL SELECT '' FROM l WHERE s = ''
)
SELECT word, count(*) AS n FROM tok GROUP BY word
"""
# Unicode White_Space: tab to carriage return, space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
WORD_COUNTS_WHITESPACE_SQL = r"""
WITH tok AS (
  SELECT unnest(regexp_extract_all(value,
    '[^\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM book_lines
)
SELECT word, count(*) AS n FROM tok GROUP BY word
"""


def top_words_per_book(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each book's k commonest non-empty Unicode words, ranked by count then word.

    Words are counted per (book, word) with a map-side combine; the per-book
    row_number filter runs as a group limit, so each task keeps only k rows
    per book before the shuffle.
    """
    lines = read_table(spark, data_dir, "book_lines").select("book_id", "value")
    words = lines.select("book_id", F.explode(unicode_tokens("value")).alias("word")).filter(F.col("word") != "")
    counts = words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("book_id").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("book_id", "rank", "word", "n")


TOP_WORDS_PER_BOOK_SQL = r"""
WITH tok AS (
  SELECT book_id, unnest(regexp_split_to_array(lower(value), '[^\p{L}\p{N}_]+')) AS word FROM book_lines
), c AS (SELECT book_id, word, count(*) AS n FROM tok WHERE word <> '' GROUP BY book_id, word),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank FROM c)
SELECT book_id, CAST(rank AS INT) AS rank, word, n FROM r WHERE rank <= 10
"""


def book_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k words that characterise each book: frequent in it, rare in the others.

    score = n · ln(books in all / books with the word), so a word that every
    book has is no keyword.
    """
    lines = read_table(spark, data_dir, "book_lines").select("book_id", "value")
    words = lines.select("book_id", F.explode(unicode_tokens("value")).alias("word")).filter(F.col("word") != "")
    counts = words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    total = lines.agg(F.count_distinct("book_id").alias("_all"))
    rarity = spread.crossJoin(F.broadcast(total)).filter(F.col("books") < F.col("_all"))
    score = F.round(F.col("n") * F.log(F.col("_all") / F.col("books")), 6)
    scored = counts.join(rarity, "word").withColumn("score", score)
    w = Window.partitionBy("book_id").orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("book_id", "rank", "word", "n", "books", "score")


BOOK_KEYWORDS_SQL = r"""
WITH tok AS (
  SELECT book_id, unnest(regexp_split_to_array(lower(value), '[^\p{L}\p{N}_]+')) AS word FROM book_lines
), c AS (SELECT book_id, word, count(*) AS n FROM tok WHERE word <> '' GROUP BY book_id, word),
b AS (SELECT word, count(*) AS books FROM c GROUP BY word),
s AS (SELECT book_id, word, n, books,
             round(n * ln((SELECT count(DISTINCT book_id) FROM book_lines) / books), 6) AS score
      FROM c JOIN b USING (word) WHERE books < (SELECT count(DISTINCT book_id) FROM book_lines)),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS rank FROM s)
SELECT book_id, CAST(rank AS INT) AS rank, word, n, books, score FROM r WHERE rank <= 10
"""
