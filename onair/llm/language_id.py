"""Language identification by prediction by partial matching (PPM).

Each language has a context tree over bytes: for contexts of up to ``order``
bytes, how often each byte followed.  A byte costs -log2 of its share after
the longest known context; one not seen there costs an escape and is looked up
after the next shorter context, down to one byte in 256.  The statistics are
frozen after training, so a text's code length under each language is exact,
and the language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.llm.batches import filled, keep_batches_small, slices, unused_name

UNKNOWN = "und"
RESULT_TYPE = "lang_pred string, score double, bits_per_byte double"
BUCKETS = 1 << 30


@dataclass
class LanguageModel:
    """Frozen context trees of all languages, as tables.

    ``symbol`` numbers the bytes seen in training (0: any other byte, which
    costs the same wherever it stands).  ``state`` gives the longest known
    context for each run of ``order`` symbols; ``bits`` the cost of each
    symbol after each context, one column per language and a last row of
    zeros.
    """

    languages: list[str]
    order: int
    symbol: np.ndarray
    state: np.ndarray
    bits: np.ndarray


def _joined(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text after ``order`` line breaks, and where these begin."""
    parts = [b"\n" * order + t.encode() for t in texts.to_pylist()]
    end = np.cumsum(list(map(len, parts)))
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], end[:-1]]).astype(np.int64)


def train(docs: DataFrame, order: int = 3, rows_per_language: int = 2000, most_contexts: int = 16384,
          text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Fit the trees on about ``rows_per_language`` labelled texts of each language.

    The sample is taken by a hash of the id, so it does not depend on how the
    rows are stored.  Rows without text or language are left out.  The trees
    keep the ``most_contexts`` commonest contexts, which bounds the model by
    that number times 256 bytes times the languages.
    """
    keep_batches_small(docs.sparkSession)
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    share = {r.lang: rows_per_language / r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return LanguageModel([], order, np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((2, 0), np.float32))
    limits = F.create_map(*[F.lit(x) for lang, part in share.items() for x in (lang, int(BUCKETS * min(1.0, part)))])

    def count(batches):
        for batch in batches:
            texts, langs = batch.column("text"), batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                own = texts.filter(pc.equal(langs, lang))
                for lo, hi in slices(own, 1 << 20):
                    a, start = _joined(own.slice(lo, hi - lo), order)
                    gram = np.zeros(len(a) - order, np.int64)
                    for k in range(order + 1):
                        gram = gram << 8 | a[k:len(a) - order + k]
                    inside = np.ones(len(a), bool)
                    inside[(start[:, None] + np.arange(order)).ravel()] = False
                    gram, n = np.unique(gram[inside[order:]], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])

    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(BUCKETS)) < F.element_at(limits, F.col("lang")))
    grams = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    lang, gram, n = (grams.column(c).to_numpy() for c in ("lang", "gram", "n"))
    return _trees(sorted(share), lang, gram, n, order, most_contexts)


def _trees(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray,
           order: int, most_contexts: int) -> LanguageModel:
    """The context trees from counts ``n`` of each run of ``order`` + 1 bytes in each language."""
    which = np.searchsorted(np.array(languages, object), lang)
    digits = np.stack([gram >> 8 * (order - k) & 255 for k in range(order + 1)], axis=1)
    seen = np.unique(digits)
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size, digits = len(seen) + 1, symbol[digits]
    state = np.zeros(size ** order, np.int32)
    shorter, place = np.full((1, size, len(languages)), 8.0), np.zeros(1, np.int64)
    levels: list[np.ndarray] = []
    for k in range(order + 1):
        code = digits[:, order - k:order] @ size ** np.arange(k - 1, -1, -1) if k else np.zeros(len(n), np.int64)
        contexts, row = np.unique(code, return_inverse=True)
        parent = place[contexts % size ** max(k - 1, 0)]
        kept = np.flatnonzero(parent >= 0)
        kept = np.sort(kept[np.argsort(-np.bincount(row, n)[kept], kind="stable")[:most_contexts]])
        new_row = np.full(len(contexts), -1)
        new_row[kept] = np.arange(len(kept))
        row, contexts = new_row[row], contexts[kept]
        bits = shorter[parent[kept]]
        for column in range(len(languages)):
            own = (which == column) & (row >= 0)
            counts = np.bincount(row[own] * size + digits[own, order], n[own], len(contexts) * size).reshape(-1, size)
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                cost = np.where(counts > 0, -np.log2(counts / (total + kinds)),
                                bits[:, :, column] - np.log2(kinds / (total + kinds)))
            bits[:, :, column] = np.where(total > 0, cost, bits[:, :, column])
        state.reshape(-1, size ** k)[:, contexts] = sum(map(len, levels)) + np.arange(len(contexts))
        place = np.full(size ** k, -1)
        place[contexts] = np.arange(len(contexts))
        levels.append(bits)
        shorter = bits
    table = np.concatenate(levels).reshape(-1, len(languages))
    zeros = np.zeros((1, len(languages)))
    return LanguageModel(languages, order, symbol, state, np.vstack([table, zeros]).astype(np.float32))


def _code_lengths(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each text under each language, and the texts' bytes."""
    a, start = _joined(texts, model.order)
    s, size, k = model.symbol[a], int(model.symbol.max()) + 1, model.order
    context = np.zeros(len(s), np.int64)
    for back in range(k, 0, -1):
        context[k:] = context[k:] * size + s[k - back:len(s) - back]
    cell = model.state[context] * np.int64(size) + s
    cell[(start[:, None] + np.arange(k)).ravel()] = len(model.bits) - 1
    bits = np.add.reduceat(np.take(model.bits, cell, axis=0), start, axis=0, dtype=np.float64)
    return bits, np.diff(np.append(start, len(a))) - k


def identify(docs: DataFrame, model: LanguageModel | Broadcast, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``bits_per_byte`` for each whole text.

    ``score`` is the language's share of the probability that all languages
    give the text.  A text that is null or has no letter is ``und`` with score
    0 and no bits.  Only the text is read; columns of these three names are
    replaced, the others stay.  A ``model`` that serves several calls is best
    broadcast once by the caller.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)
    shared = model if isinstance(model, Broadcast) else spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT_TYPE)
    def predict(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        model, texts = shared.value, filled(texts)
        out = [[], [], []]
        for lo, hi in slices(texts, 1 << 18):
            ok = lettered.slice(lo, hi - lo).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            lang, score, rate = np.full(hi - lo, UNKNOWN, object), np.zeros(hi - lo), np.full(hi - lo, np.nan)
            if ok.any():
                bits, size = _code_lengths(model, texts.slice(lo, hi - lo).filter(pa.array(ok)))
                least = bits.min(1)
                lang[ok] = np.array(model.languages, object)[bits.argmin(1)]
                score[ok] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                rate[ok] = least / size
            for column, part in zip(out, (lang, score, rate)):
                column.append(part)
        lang, score, rate = (np.concatenate(c) if c else np.zeros(0) for c in out)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rate, pa.float64(), from_pandas=True)],
            ["lang_pred", "score", "bits_per_byte"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    result = unused_name(docs, "language")
    once = predict.asNondeterministic()  # or a filter on the result would have each text judged twice, in two workers
    found = docs.withColumn(result, once(F.col(text_col), lettered))
    return found.withColumns({c: F.col(result)[c] for c in ("lang_pred", "score", "bits_per_byte")}).drop(result)
