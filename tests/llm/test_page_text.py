"""Wrappers learnt from pages made up for the test."""

import random
import time

import pytest

from sparklens.llm import page_text

PAGES = "page_id long, url string, html string, text string, reference string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def extract(spark, htmls, url="http://h.example/"):
    rows = [(i, url, h, None, None) for i, h in enumerate(htmls)]
    return {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, PAGES).repartition(3)).collect()}


def test_article_is_found_without_telling_names(spark):
    rng = random.Random(1)
    shared = "This notice stands in every article."
    pages, wanted = [], []
    for i in range(40):
        blocks = [words(rng, 5), *(words(rng, rng.randint(20, 60)) for _ in range(rng.randint(1, 5))), shared]
        links = "".join(f"<div><a href=/{j}>{words(rng, 3)}</a></div>" for j in range(rng.randint(2, 9)))
        pages.append(
            f"<html><body><div class=q1><div>Our site</div><div>Imprint</div></div><div class=q2>{links}</div>"
            f"<div class=q3>{''.join(f'<div>{b}</div>' for b in blocks)}</div><div class=q4>{words(rng, 2)}</div></body></html>"
        )
        wanted.append("\n".join(blocks))
    found = extract(spark, pages)
    assert [found[i] for i in range(40)] == wanted


def test_shared_sentences_of_declared_articles_stay(spark):
    page = "<body><nav>a b</nav><article><p>Always the same.</p><p>Part {0}</p></article><div class=ad>{0} buy</div></body>"
    found = extract(spark, [page.format(i) for i in range(12)] + [None, ""])
    assert [found[i] for i in range(12)] == [f"Always the same.\nPart {i}" for i in range(12)]
    assert found[12] == found[13] == ""


@pytest.mark.parametrize("kind", ["deep", "wide", "unlike"])
def test_deep_and_wide_pages_neither_crash_nor_stall(spark, kind):
    rng = random.Random(2)
    made = {
        "deep": lambda i: "<div>" * 20_000 + f"text {i}",
        "wide": lambda i: "".join(f"<p>{i} {j}</p>" for j in range(20_000)),
        "unlike": lambda i: "".join(f"<{rng.choice(['p', 'h2', 'ul', 'div'])}>{i} {j}" for j in range(3_000)),
    }[kind]
    begun = time.time()
    found = extract(spark, [f"<body>{made(i)}</body>" for i in range(6)])
    assert time.time() - begun < 60
    assert all(found[i].split() and str(i) in found[i] for i in range(6))


def test_empty_table(spark):
    assert page_text.extract(spark.createDataFrame([], PAGES)).count() == 0
