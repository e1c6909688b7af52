"""Empty tables, missing values and columns whose names clash with the operators' own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from onair.llm import language_id, merkle, quality
from onair.llm.nearest import largest_inner_products
from onair.llm.packing import pack
from onair.llm.pieces import encode_pieces
from onair.llm.simhash import near_duplicates
from onair.llm.site_lines import drop_site_lines
from onair.llm.url_rules import judge_urls

CLASHING = ["_host", "_common", "_kept", "_language", "_quality", "__quality", "host", "line", "id", "label", "share"]
ROWS = [(1, "the cat and the house", "en", "s", 21), (2, None, None, None, None), (3, "", "en", "s", 0), (3, "", "en", "s", 0), (None, "der hund", "de", None, 8)]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    return table.withColumns({c: F.lit(f"own {c}") for c in CLASHING})


@pytest.fixture(scope="module")
def operators(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    return {
        "language": lambda t: language_id.identify(t, language_id.train(t)),
        "quality": lambda t: quality.score_quality(t, quality.train(t, labels)),
        "site lines": drop_site_lines,
        "fingerprints": lambda t: merkle.add_fingerprints(t, {"text": "print"}),
        "pieces": encode_pieces,
    }


@pytest.mark.parametrize("name", ["language", "quality", "site lines", "fingerprints", "pieces"])
def test_all_rows_and_columns_stay(docs, operators, name):
    found = operators[name](docs)
    assert sorted(repr((r.doc_id, r.text, *(r[c] for c in CLASHING))) for r in found.collect()) == sorted(
        repr((i, text, *(f"own {c}" for c in CLASHING))) for i, text, *_ in ROWS)
    assert operators[name](docs.limit(0)).collect() == []


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert near_duplicates(none).collect() == [] and pack(none).collect() == []
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert largest_inner_products(vectors, vectors).collect() == []
    rules = spark.createDataFrame([("org", "/", "allow")], "host string, path string, verdict string")
    assert judge_urls(spark.createDataFrame([], "url string"), rules).collect() == []


def test_pipeline_runs_over_odd_and_empty_rows(spark, docs, tmp_path):
    folder = str(tmp_path)
    table = docs.select("doc_id", "text", "lang", "source", "n_chars")
    table.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{folder}/labels.parquet")
    for rows, name in ((table, "some"), (table.limit(0), "none")):
        kept = rows
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, folder)
            assert kept.columns == table.columns, name
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder).collect()
        assert {r.doc_id for r in packed} <= {1, None} and bool(packed) == (name == "some")


def test_texts_that_repeat_words_keep_a_likeness_to_their_edits():
    words = [w for w in ("of", "and", "rain", "tree", "sun", "moss", "reed", "hay") if len(merkle.phrases(f"{w} {w}")) == 1]
    text = " ".join(words[:2] * 60)
    edited = text[:len(text) // 2] + "something else entirely " * 12
    assert 0.1 < merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(edited)) < 1


def test_views_learn_from_documents_without_labels(spark):
    # Made-up pages: only the source tells the kinds apart, and only few pages of each have a label.
    rows = [(i, ("plain words in a row " if i % 2 else "BUY IT NOW!! ") * 5 + str(i), "good" if i % 2 else "bad", "en", 50) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    model = quality.train(table, table.where("doc_id < 40").select("doc_id", (F.col("doc_id") % 2).alias("quality")), per_round=50)
    assert all((r.quality_score > 0.5) == bool(r.doc_id % 2) for r in quality.score_quality(table, model).collect())
