"""Tokenizers as array-valued column expressions.

Word characters are letters (any L* category), numbers (any N*) and the
underscore; combining marks are not word characters.  All tokenizers run in
the JVM's regex engine, so no text leaves the executors' JVMs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparklens.functions.scalar import col, simple_lower

WORD = r"[\p{L}\p{N}_]"
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
WORD_OR_SEPARATOR_RUN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+"
NON_ASCII_WORD_RUN = r"[^A-Za-z0-9_]+"
NON_WHITESPACE_RUN = r"(?U)\S+"


def whitespace_tokens(line: str | Column) -> Column:
    """Maximal runs of characters that are not Unicode White_Space; no empty tokens.

    Case, punctuation and accents are kept.
    """
    return F.regexp_extract_all(col(line), F.lit(NON_WHITESPACE_RUN), 0)


def unicode_tokens(line: str | Column) -> Column:
    """Lower-case, then split on runs of non-word characters, keeping empty pieces.

    A leading separator run gives a leading empty token, a trailing one a
    trailing empty token, and an empty line a single empty token.
    """
    s = simple_lower(line)
    return F.when(s == "", F.array(F.lit(""))).otherwise(F.split(s, NON_WORD_RUN, -1))


def boundary_tokens(line: str | Column) -> Column:
    """Lower-case, then cut at every word boundary.

    Every maximal run of word characters and every maximal run of other
    characters is a token; an empty token precedes a line that starts with a
    word character and follows one that ends with one; an empty line is one
    empty token.  'a b' gives '', 'a', ' ', 'b', ''.
    """
    s = simple_lower(line)
    empty = F.array(F.lit(""))
    none = F.array().cast("array<string>")
    lead = F.when(s.rlike("^" + WORD), empty).otherwise(none)
    trail = F.when(s.rlike(WORD + r"\z"), empty).otherwise(none)
    runs = F.regexp_extract_all(s, F.lit(WORD_OR_SEPARATOR_RUN), 0)
    return F.when(s == "", empty).otherwise(F.concat(lead, runs, trail))


def ascii_tokens(line: str | Column) -> Column:
    """Split on runs of characters other than ASCII letters, digits and underscore,
    drop empty pieces, then lower-case.  A non-ASCII letter separates words."""
    pieces = F.split(col(line), NON_ASCII_WORD_RUN, -1)
    return F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.lower(p))
