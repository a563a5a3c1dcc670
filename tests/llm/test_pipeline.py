"""All stages from documents to packed sequences, on texts made up for the test."""

import random

import corpus_pipeline
from sparklens.llm.common import settle
from tests.llm.test_corpus_operators import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, rows):
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    kept, docs = {}, corpus_pipeline.documents(spark, folder)
    for name, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, docs, folder), name)
        kept[name] = docs
    return kept


def test_stages_keep_clean_documents_and_drop_copies(spark, workdir):
    rng = random.Random(5)
    clean = [prose(100 + i, 120) for i in range(30)]
    near = clean[0].split(" ")
    near[60] = "changed"
    texts = [*clean, clean[1], clean[1], " ".join(near), None, "", "12 ½", prose(200, 80) + " " + prose(300, 60), prose(201, 80) + " " + prose(300, 60)]
    rows = [(i, t, rng.choice(["en", None]), "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    kept = run(spark, workdir, rows)
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in kept.items()}
    columns = [c.split()[0] for c in DOCS.split(", ")]
    assert all(df.columns == columns for name, df in kept.items() if name != "pack_sequences")
    assert ids["identify_language"] == set(range(38)) - {33, 34, 35}
    assert ids["identify_language"] - ids["remove_exact_copies"] == {1, 30}
    assert len(ids["remove_exact_copies"] - ids["remove_near_duplicates"]) == 1
    assert ids["remove_exact_copies"] - ids["remove_near_duplicates"] < {0, 32}
    assert ids["remove_near_duplicates"] == ids["remove_repeated_text"] == ids["pack_sequences"]
    left = {r.doc_id: r.text for r in kept["remove_repeated_text"].collect()}
    assert all(left[i] == clean[i] for i in range(2, 30)) and len(left[36]) < len(texts[36]) - 200
    assert all(r.lang == "en" for r in kept["remove_repeated_text"].collect())


def test_empty_table_passes_all_stages(spark, workdir):
    assert run(spark, workdir, [])["pack_sequences"].count() == 0
