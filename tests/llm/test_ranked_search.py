"""Search against scoring every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from sparklens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, rank string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, most=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    held = Counter(t for _, c in counted for t in c)
    count, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    found = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 10 + (90 * c.total() * count) // length if length else 10
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(terms(text))
            )
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


def answers(spark, docs, items, **parameters):
    rows = spark.createDataFrame([(*d, None, None) for d in docs], DOCS).repartition(3)
    found = ranked_search.search(rows, spark.createDataFrame(items, "item_id long, text string"), **parameters)
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("query_chars", [10**6, 60])
def test_search_equals_scoring_every_document(spark, query_chars):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéÉX9", k=rng.randint(1, 4))) for _ in range(400)]
    made = lambda n: rng.choice([" ", "-", ", "]).join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=n))
    texts = [made(rng.randint(0, 80)) for _ in range(1500)]
    texts += [*texts[:40], None, "", "!!", "ſK İ ß", "日本語 x", made(30_000), *[texts[3]] * 30]
    items = [(i, made(rng.randint(0, 12))) for i in range(12)] + [(90, None), (91, "nowhere else"), (92, texts[3]), (93, made(900)), (94, "ſk é")]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    assert answers(spark, docs, items, query_chars=query_chars) == expected(docs, items)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs, items = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "b c"), (3, "d e f"), (4, "g")], [(1, "a"), (1, "a"), (2, "D"), (None, "c")]
    rows = spark.createDataFrame([(*d, None, None) for d in docs], DOCS)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.item_id, r["rank"], r.doc_id) for r in ranked_search.search(rows, asked).collect()}
    assert found == {(1, 1, None), (1, 2, 1), (1, 3, 1), (2, 1, 3), (None, 1, 2)}
    assert ranked_search.search(rows, asked.limit(0)).count() == 0
    assert ranked_search.search(rows.limit(0), asked).count() == 0
