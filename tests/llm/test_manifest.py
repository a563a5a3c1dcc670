"""The manifest against one built by sorting, on rows made up for the test."""

import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from sparklens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, slot long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [None if v is None else str(v) for v in (row[0], row[1], row[2], row[3], text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for each leaf what stands left and right of its path on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 8
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])))
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def expected(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    made = {}
    for lang in langs:
        by_lang[lang].sort(key=lambda r: r[0])
        made[lang] = tree([leaf(r, r[4]) for r in by_lang[lang]])
    root, tops = tree([made[x][0] for x in langs])
    found = {}
    for lang, top in zip(langs, tops):
        subroot, paths = made[lang]
        for row, path in zip(by_lang[lang], paths):
            path = path + top
            changed = row[4]
            if changed is not None and crc32(str(row[0]).encode()) % 3 == 0:
                changed = "".join(c.lower() if "A" <= c <= "Z" else c for c in changed)
            node = leaf(row, changed)
            for left, right in path:
                node = digest(left, node, right)
            found[row[0]] = (leaf(row, row[4]), subroot, root, digest(*(a + b for a, b in path)), node, node == root)
    return found


def of(df, **parameters):
    text = F.col("text")
    fields = lambda t: manifest.hash_of(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), t)
    touched = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return manifest.manifest(df, fields(text), fields(F.when(touched, manifest.ascii_lower(text)).otherwise(text)), **parameters)


@pytest.mark.parametrize("count", [1, 2, 9, 700])
def test_manifest_equals_one_built_by_sorting(spark, count):
    rng = random.Random(count)
    texts = ["", None, "ABC def", "ÄÖ É Ab", "x" * 50_000 + "Y", "日本 A"]
    ids = rng.sample(range(-(2**40), 2**40), count // 2) + list(range(count - count // 2))
    rows = [(i, rng.choice(["s", None, ""]), rng.choice(["en", "en", "en", None, "", "é", "z"]), rng.choice([3, None]), rng.choice(texts), "t", 1) for i in ids]
    found = of(spark.createDataFrame(rows, SCHEMA).repartition(3), at_once=1 if count > 100 else 4).collect()
    assert len(found) == count
    wanted = expected(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) == wanted[r.doc_id]


def test_root_does_not_depend_on_storage_when_ids_repeat(spark):
    rows = [(i % 5 if i % 3 else None, "s", "en", 1, f"Text {i % 40}", "t", 1) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    one, other = of(df.repartition(7)).collect(), of(df.orderBy(F.desc("text")).coalesce(1)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id, r.leaf, r.proof_sha256)
    assert len(one) == 200 and {r.root for r in one} == {r.root for r in other}
    assert sorted(map(key, one)) == sorted(map(key, other))


def test_empty_table_has_no_manifest(spark):
    assert of(spark.createDataFrame([], SCHEMA)).count() == 0
