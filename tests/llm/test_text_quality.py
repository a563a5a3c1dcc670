"""Counts against plain versions, and verdicts on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from sparklens.llm import text_quality

SCHEMA = "doc_id long, text string, score string, kept string"
ODD = [
    "", None, " \n\t", "a", "one two three four five six seven eight nine", "ten words are just enough for a text to stay here",
    "é ü  日本　語 🎉 \x1c x\x0by", "a b\n\n a b\na b\r\na b\n", "# * $ % & | < > #*", "Word " * 40_000, "x y z " * 3 + "end " * 6,
    "a b c d e f a b c d e g a b c d e h", "日" * 30_000,
]


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, seen, repeated = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def prose(rng, letters, words):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 2))) for _ in range(words))


def test_counts_equal_plain_ones(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab \n\t#é", k=rng.randint(0, 300))) for _ in range(200)]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    found = text_quality.judge(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "doc_id long")).collect()
    assert len(found) == len(texts)
    for r in found:
        wanted = expected(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted, texts[r.doc_id]
        failed = wanted[0] < 10 or 100 * wanted[4] > 20 * wanted[0]
        assert (r.base_failed, r.kept) == (failed, not failed)


def test_text_unlike_the_trusted_goes(spark):
    rng = random.Random(2)
    good = [prose(rng, "abcdefgh", 150) for _ in range(600)]
    junk = [prose(rng, "stuvwxyz", 150) for _ in range(80)]
    rows = [(i, t, None, None) for i, t in enumerate(good + junk)] + [(None, good[0], None, None), (3, good[3], None, None)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 600, 2)] + [(0,), (None,), (10**9,)], "doc_id long")
    found = text_quality.judge(spark.createDataFrame(rows, SCHEMA).repartition(3), trusted).collect()
    assert len(found) == len(rows)
    assert np.mean([r.kept for r in found if r.doc_id is None or r.doc_id < 600]) > 0.98
    assert not any(r.kept for r in found if r.doc_id is not None and r.doc_id >= 600)


@pytest.mark.parametrize("loss, least", [(0, -2.0), (0.1, -1.0), (0.5, 0.5)])
def test_threshold_costs_no_more_than_allowed(spark, loss, least):
    scores = [-2.0, -1.0, -1.0, 0.25, 0.5, 0.5, 0.5, 0.5, 0.75, 1.0]
    assert text_quality.threshold(spark.createDataFrame([(s,) for s in scores], "score double"), loss) == least


def test_empty_table(spark):
    assert text_quality.judge(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1,)], "doc_id long")).count() == 0
