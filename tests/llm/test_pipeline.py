"""The stages one after another on odd rows; all texts are made up for the test."""

import random

import corpus_pipeline
from tidemark.session import new_workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, text_key string, row int"


def documents():
    draw = random.Random(2)
    words = lambda n: " ".join("".join(draw.choices("aeioutrnsl", k=6)) for _ in range(n))
    passage = words(30)
    texts = {i: words(40) for i in range(60)}
    texts |= {i: words(30) + " vilest " + words(5) for i in range(60, 100)}
    texts |= {200: texts[0], 201: f"{words(20)} {passage} {words(20)}", 202: " ".join(map(str, range(30_000))), 203: None, 204: "", None: words(40)}
    rows = [(i, t, "en", "s", len(t or ""), "x", "y", 1) for i, t in texts.items()]
    return rows + [rows[5]], passage


def test_stages(spark):
    rows, passage = documents()
    folder = new_workspace(spark, "test-corpus")
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(95)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        found = docs.collect()
        assert all((r.score, r.text_key, r.row) == ("x", "y", 1) for r in found)
        kept.append(sorted((r.doc_id for r in found), key=str))
        docs = spark.createDataFrame(found, SCHEMA)
    clean = [*range(60), 202, None]
    assert kept[0] == sorted([*clean, 5, 200, 201, 203, 204], key=str)
    assert kept[1] == kept[0]
    # Of 0 and its copy one stays, and one of those without text: the copy's lines are gone by then.
    assert kept[2] == sorted([*clean, 201, 200], key=str)
    assert kept[3] == sorted([*clean, 200], key=str)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(kept[3]) and max(r.offset + r.length for r in packed) <= 4096


def test_empty_tables(spark):
    folder = new_workspace(spark, "test-corpus")
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
