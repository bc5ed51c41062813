"""Stages of the corpus pipeline on small rows made up for the tests."""

import random
from collections import Counter

import corpus_pipeline


def test_repeated_rows_are_one_document(spark):
    rows = [(i, " ".join(f"{i}w{j}" for j in range(30 + i)), "ab"[i % 2]) for i in range(20)]
    once = spark.createDataFrame(rows, "doc_id long, text string, source string")
    twice = once.unionByName(once.filter("doc_id < 5"))
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, twice, "").collect())) == rows
    mixed = Counter(r.doc_id for r in corpus_pipeline.mix(spark, twice, "").collect())
    assert mixed == Counter(r.doc_id for r in corpus_pipeline.mix(spark, once, "").collect())
    assert mixed and max(mixed.values()) <= 3


def test_rows_without_an_id_pass_the_stages(spark):
    rows = [(None if i < 4 else i, " ".join(f"{i}w{j}" for j in range(30)), "a") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        assert sorted(map(tuple, stage(spark, docs, "").collect()), key=str) == sorted(rows, key=str)


def test_documents_without_words_are_not_in_the_mix(spark):
    texts = [None, "", " \n", *[f"{i} " * 40 for i in range(9)]]
    docs = spark.createDataFrame([(i, text, "a") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.doc_id for r in corpus_pipeline.mix(spark, docs, "").collect()} == set(range(3, 12))
    assert corpus_pipeline.mix(spark, docs.limit(3), "").count() == 0


def test_rows_that_differ_in_the_place_of_a_null_stay(spark):
    rows = [(1, None, "a"), (1, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows, key=str)


def test_the_whole_pipeline(spark, tmp_path):
    """Made up: abusive documents, copies, a benchmark item and odd texts among plain ones."""
    draw = random.Random(6)

    def prose(n):
        return " ".join(f"w{int(draw.expovariate(0.01))}" for _ in range(n))

    item = prose(30)
    plain = {i: prose(80) for i in range(120)}
    toxic = {i: f"{prose(20)} vile scum {prose(20)} vile scum" for i in range(200, 240)}
    others = {300: plain[0], 301: plain[1] + " more", 302: f"{prose(20)} {item} {prose(20)}", 303: None, 304: ""}
    docs = [(i, text, "en", "a", 1) for i, text in (plain | toxic | others).items()]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars int"),
              "labels": ([(i, 1, int(i in toxic)) for i in (plain | toxic)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.collect()} == set(plain)
    assert "shard" in result.columns
