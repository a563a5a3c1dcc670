
from sparklens.functions.scalar import simple_lower
from sparklens.functions.text import ascii_tokens, boundary_tokens, unicode_tokens, whitespace_tokens
from sparklens.operators.text import token_counts, vocabulary


def tokens(spark, fn, line):
    df = spark.createDataFrame([(line,)], "value string")
    return df.select(fn("value").alias("t")).first()["t"]


def test_whitespace_keeps_case_and_punctuation(spark):
    assert tokens(spark, whitespace_tokens, "Été, don't go!") == ["Été,", "don't", "go!"]


def test_whitespace_splits_on_unicode_white_space_only(spark):
    line = "a\tb\u00a0c\u3000d\u2028e\x1cf  "
    assert tokens(spark, whitespace_tokens, line) == ["a", "b", "c", "d", "e\x1cf"]
    assert tokens(spark, whitespace_tokens, "") == []


def test_ascii_tokens(spark):
    got = tokens(spark, ascii_tokens, "Été, don't go!")
    assert sorted(got) == sorted(["t", "don", "t", "go"])
    assert tokens(spark, ascii_tokens, "café") == ["caf"]


def test_unicode_tokens_keep_empty_pieces(spark):
    assert tokens(spark, unicode_tokens, "Été, don't go!") == ["été", "don", "t", "go", ""]
    assert tokens(spark, unicode_tokens, "") == [""]
    assert tokens(spark, unicode_tokens, " x") == ["", "x"]


def test_unicode_tokens_split_decomposed_accents(spark):
    # 'e' followed by a combining acute accent: the mark is not a word character.
    assert tokens(spark, unicode_tokens, "cafe\u0301s") == ["cafe", "s"]


def test_boundary_tokens(spark):
    assert tokens(spark, boundary_tokens, "a b") == ["", "a", " ", "b", ""]
    assert tokens(spark, boundary_tokens, "") == [""]
    assert tokens(spark, boundary_tokens, "!a") == ["!", "a", ""]
    assert tokens(spark, boundary_tokens, "a!") == ["", "a", "!"]


def test_simple_lower_is_one_to_one(spark):
    df = spark.createDataFrame([("İΣΑΣ ÉTÉ",)], "v string")
    assert df.select(simple_lower("v")).first()[0] == "iσασ été"


def test_token_counts_and_vocabulary(spark):
    lines = spark.createDataFrame([("Ab ab",), ("",), ("x!",)], "value string")
    counts = {r["word"]: r["n"] for r in token_counts(lines, unicode_tokens("value")).collect()}
    assert counts == {"ab": 2, "": 2, "x": 1}
    stats = vocabulary(lines, unicode_tokens("value")).first().asDict()
    assert stats == {"lines": 3, "tokens": 5, "nonempty_tokens": 3, "distinct_words": 2}
