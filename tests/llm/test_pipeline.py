"""Stages of the corpus pipeline on documents without ids and with reused ones.  All texts are invented for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def frame(spark, texts):
    """Every text once without an id and, with a word more, once under an id that all share."""
    rows = [(doc_id, text + more, "en", "web", len(text + more)) for text in texts for doc_id, more in ((None, ""), (7, " again"))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


def texts_of(docs) -> list[str]:
    return sorted(row.text for row in docs.collect())


def test_a_rejected_text_takes_no_other_along(spark):
    plain = [" ".join(f"word{i * j % 89} goes{j}" for j in range(40 + i)) for i in range(1, 40)]
    assert texts_of(corpus_pipeline.quality_rules(spark, frame(spark, [*plain, "too short"]), "")) == texts_of(frame(spark, plain))


def test_different_texts_are_kept_and_repeated_rows_once(spark):
    rng = random.Random(5)
    docs = frame(spark, [" ".join(str(rng.random()) for _ in range(60)) for _ in range(6)]).where("doc_id is null")
    docs = docs.union(docs.selectExpr("7L", "reverse(text)", "lang", "source", "n_chars"))
    assert texts_of(corpus_pipeline.one_of_each_group(spark, docs.union(docs), "")) == texts_of(docs)


def test_a_benchmark_passage_takes_no_other_text_along(spark, tmp_path):
    words = " ".join(f"question{i}" for i in range(60))
    spark.createDataFrame([(1, words)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [" ".join(f"clean{i}x{j}" for j in range(60)) for i in range(3)]
    assert texts_of(corpus_pipeline.without_benchmarks(spark, frame(spark, [*clean, words]), str(tmp_path))) == texts_of(frame(spark, clean))


def test_the_rest_of_a_text_keeps_its_form(spark):
    passage = "\n".join(" ".join(f"line{i}word{j}" for j in range(6)) for i in range(5))
    rows = [
        (1, f"# Title\n\n  {passage}\n\tend", 0),
        (2, f"first line\n\n    indented\t{passage}\nnext  line\n", 0),
        (3, f"{passage}\n  after\n", 0),
        (4, passage, 0),
        (None, f"before\n{passage}  ", 0),
        (5, None, 0),
        (6, " \n", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint").selectExpr("*", "'kept' as n_removed", "1 as version", "2 as ranges", "3 as row", "4 as id")
    left = corpus_pipeline.without_repeated_passages(spark, docs.union(docs.limit(0)), "")
    assert left.columns == docs.columns
    found = {r.doc_id: r for r in left.collect()}
    # The document without an id is the earliest.
    assert {i: r.text for i, r in found.items()} == {None: rows[4][1], 1: "# Title\n\n  end", 2: "first line\n\n    indented\nnext  line\n", 3: "after\n", 5: None, 6: " \n"}
    assert all(r.n_chars == (r.text and len(r.text)) and r.n_removed == "kept" and (r.version, r.ranges, r.row, r.id) == (1, 2, 3, 4) for r in found.values())


def test_token_ids(spark):
    docs = frame(spark, ["a text", "", "é"])
    assert {(r.doc_id, r.n_tokens == len(r.ids)) for r in corpus_pipeline.token_ids(spark, docs, "").collect()} == {(None, True), (7, True)}


def test_the_whole_pipeline_on_few_and_no_documents(spark, tmp_path):
    words = " ".join(f"question{i}" for i in range(60))
    spark.createDataFrame([(1, words)], "item_id bigint, text string").write.parquet(f"{tmp_path}/some/benchmark.parquet")
    clean = [" ".join(f"clean{i}x{j}" for j in range(60)) for i in range(3)]
    frame(spark, [*clean, words]).where("doc_id is null").selectExpr("*", "1 as version", "2 as n_removed").write.parquet(f"{tmp_path}/some/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/some").count() == 3
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    frame(spark, ["x"]).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
