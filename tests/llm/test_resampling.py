"""Resampling towards a target against a plain count of word runs."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from onair.llm import resampling
from onair.llm.resampling import drawn_documents, rank_by_likeness

GIVEN = "doc_id long, text string, rank string"


def _runs(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _plain(docs, target):
    bucket = lambda run: crc32(run.encode()) % 10000
    own, wanted = (Counter(bucket(r) for text in texts for r in _runs(text)) for texts in ([t for _, t, _ in docs], target))
    total, aim = own.total() + 10000, wanted.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * total / ((own[b] + 1) * aim)))
    rows = []
    for doc_id, text, _ in docs:
        runs, draw = _runs(text), int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in runs) // len(runs) if runs else 0
        rows.append([doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None])
    long = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long[:len(long) // 4], 1):
        row[4] = rank
    return rows


@pytest.fixture(scope="module")
def docs():
    draw = np.random.default_rng(6)
    words = ["News", "of", "the", "Straße", "42", "don't", "ÀB", "日本", "a.b", "rain"]
    rows = [(i, " ".join(draw.choice(words[i % 2 * 4:], draw.integers(0, 60))), "old") for i in range(400)]
    return rows + [(400, None, ""), (401, "", ""), (402, "... !", ""), (403, "x" * 9000, ""), (None, "short", ""), (5, *rows[5][1:])]


def test_weights_scores_and_ranks_match_a_plain_count(spark, docs):
    target = ["the news of the rain", None, "News of 42"]
    table = spark.createDataFrame(docs, GIVEN)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    found = rank_by_likeness(table, aim)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr(tuple(r)) for r in _plain(docs, target))
    drawn = {r.doc_id for r in found.where("rank is not null").collect()}
    kept = drawn_documents(table, found)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == drawn
    assert rank_by_likeness(table.limit(0), aim).collect() == []
    assert rank_by_likeness(table, aim.limit(0)).count() == len(docs)


def test_long_texts_split_in_parts_have_the_same_runs(monkeypatch, docs):
    split = resampling.pre_tokenizers.Split(resampling.Regex(resampling.WORD), "removed", invert=True)
    texts = [re.sub(" +", " ", re.sub(resampling.GAP, " ", (t or "").lower())) for _, t, _ in docs[::9]]
    whole = [resampling.run_hashes(t, split, 3) for t in texts]
    monkeypatch.setattr(resampling, "PART_CHARS", 5)
    for text, (words, hashes) in zip(texts, whole):
        parts = resampling.run_hashes(text, split, 3)
        assert parts[0] == words and sorted(parts[1].tolist()) == sorted(hashes.tolist())
