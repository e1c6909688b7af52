"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text)) for i, text, lang in rows], SCHEMA)


def test_texts_in_a_language_without_labels_go_and_all_others_stay(spark):
    words = {"en": "the cat and this house with that thing", "de": "der hund und das haus mit einem ding",
             None: "kissa juoksee nopeasti pitkin jokea yöllä"}
    draw = np.random.default_rng(2)
    rows = [(3 * i + k, " ".join(draw.choice(words[lang].split(), 40)), lang) for i in range(100) for k, lang in enumerate(words)]
    rows += [(1000, " ".join(draw.choice(words["en"].split(), 40)), None), (1001, "the cat", None), (1002, "12 !", "en")]
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, _table(spark, rows), "").collect()}
    assert kept == {i for i, _, lang in rows if lang} - {1002} | {1000, 1001}


def test_one_row_of_each_near_duplicate_component_stays(spark):
    draw = np.random.default_rng(4)
    a, b, c = (" ".join(f"w{n}" for n in draw.integers(0, 9999, 200)) for _ in range(3))
    rows = [(1, a, "en"), (2, a, "en"), (2, b, "en"), (3, b, "en"), (3, b, "en"), (None, a, "en"), (None, c, "en"), (None, c, "en")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, _table(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (2, b), (0, c)])
