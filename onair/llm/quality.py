"""A quality classifier trained by co-training on two views of a page.

One classifier sees the text alone, the other the page's metadata alone.  In
each round either one labels the unlabelled pages it is surest of, and these
join the other's training rows.  Afterwards both are calibrated on labelled
pages that took no part in training, and their calibrated log-odds add up to
one score for every document.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.llm.batches import ROWS_OF_FEATURES, filled, keep_batches_small, slices, unused_name
from onair.session import stored

METADATA_SLOTS = 256
WORD_SLOTS = 512
#: Steps from 0 to 1 in which a share of repetition is told apart.
REPEAT_STEPS = 8
BUCKETS = 1 << 30


def _byte_classes() -> np.ndarray:
    """Classes of bytes: lower case, upper case, digit, part of a non-ASCII letter, control, and each sign its own."""
    kinds, classes = {}, np.zeros(256, np.int64)
    for b in range(256):
        c = chr(b)
        kind = ("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c) if 32 <= b < 127 else (
            "é" if b > 127 else "\n" if b == 10 else "\t")
        classes[b] = kinds.setdefault(kind, len(kinds))
    return classes


CLASSES = _byte_classes()
KINDS = int(CLASSES.max()) + 1


def class_features(texts: list[bytes]) -> np.ndarray:
    """Per text, the root of the share of each pair of neighbouring byte classes."""
    kind = CLASSES[np.frombuffer(b"".join(texts), np.uint8)]
    row = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    same = row[1:] == row[:-1]
    cell = (row[:-1] * KINDS + kind[:-1]) * KINDS + kind[1:]
    pairs = np.bincount(cell[same], minlength=len(texts) * KINDS * KINDS).reshape(len(texts), -1)
    return np.sqrt(pairs / np.maximum(pairs.sum(1, keepdims=True), 1)).astype(np.float32)


def word_features(text: str) -> np.ndarray:
    """The root of the share of each slot of hashed words, and indicators of how much words and lines repeat.

    Three shares count: words equal to the one before, the most frequent word
    (of ten words or more), and lines seen before in the text.
    """
    out = np.zeros(WORD_SLOTS + 3 * (REPEAT_STEPS + 1), np.float32)
    words = text.split()
    if not words:
        return out
    counts = Counter(words)
    times = np.fromiter(counts.values(), np.int64, len(counts))
    slots = np.fromiter((crc32(w.encode()) % WORD_SLOTS for w in counts), np.int64, len(counts))
    out[:WORD_SLOTS] = np.sqrt(np.bincount(slots, times, WORD_SLOTS) / len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    repeats = (sum(map(eq, words, words[1:])) / max(len(words) - 1, 1), times.max() / len(words) if len(words) > 9 else 0,
               1 - len(set(lines)) / len(lines))
    for i, share in enumerate(repeats):
        out[WORD_SLOTS + i * (REPEAT_STEPS + 1) + int(np.ceil(share * REPEAT_STEPS))] = 1
    return out


def text_features(texts: pa.Array) -> np.ndarray:
    """Per text, its byte classes, words and repetition, over the whole text."""
    texts, out = filled(texts), []
    for lo, hi in slices(texts):
        parts = texts.slice(lo, hi - lo).to_pylist()
        out.append(np.hstack([class_features([t.encode() + b"\n" for t in parts]), np.stack([word_features(t) for t in parts])]))
    return np.concatenate(out) if out else np.zeros((0, KINDS * KINDS + WORD_SLOTS + 3 * (REPEAT_STEPS + 1)), np.float32)


def metadata_features(columns: list[pa.Array]) -> np.ndarray:
    """Per page, hashed indicators of its metadata; numbers count by their order of magnitude."""
    rows = np.zeros((len(columns[0]), METADATA_SLOTS), np.float32)
    for number, column in enumerate(columns):
        for i, value in enumerate(column.to_pylist()):
            if isinstance(value, (int, float)) and value == value:
                value = round(np.log2(1 + abs(value)))
            rows[i, crc32(f"{number}={value}".encode()) % METADATA_SLOTS] = 1
    return rows


@dataclass
class LinearModel:
    """Logistic regression with a calibrated slope and offset."""

    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return self.slope * (rows @ self.weights + self.offset) + self.shift


def fit(rows: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 300) -> LinearModel:
    """Logistic regression by accelerated gradient steps; both classes weigh the same."""
    weight = np.where(labels, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) / len(labels)
    w, b = np.zeros(rows.shape[1], np.float32), 0.0  # as the rows, which would be copied at each step otherwise
    w_ahead, b_ahead = w, b
    rate = 4 / (float(np.square(rows).sum(1).max()) + 1 + 4 * penalty)
    for step in range(steps):
        error = (weight * (1 / (1 + np.exp(-np.clip(rows @ w_ahead + b_ahead, -50, 50))) - labels)).astype(np.float32)
        w_new = w_ahead - np.float32(rate) * (rows.T @ error + np.float32(penalty) * w_ahead)
        b_new = b_ahead - rate * error.sum()
        momentum = np.float32(step / (step + 3))
        w_ahead, b_ahead = w_new + momentum * (w_new - w), b_new + momentum * (b_new - b)
        w, b = w_new, b_new
    return LinearModel(w, b)


def calibrate(model: LinearModel, rows: np.ndarray, labels: np.ndarray) -> LinearModel:
    """``model`` with the slope and shift under which its odds match these labels (Platt scaling)."""
    z, (slope, shift) = model.log_odds(rows), (0.0, 0.0)
    x = np.stack([z, np.ones_like(z)], 1)
    target = np.where(labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ [slope, shift], -50, 50)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        slope, shift = np.array([slope, shift]) - np.linalg.solve(hessian, x.T @ (p - target) + 1e-6 * np.array([slope, shift]))
    return LinearModel(model.weights, model.offset, max(slope, 0.0), shift)


@dataclass
class QualityModel:
    """Both views' classifiers and the log-odds of a good page before anything is seen."""

    text: LinearModel
    metadata: LinearModel
    prior: float
    metadata_cols: tuple[str, ...]


#: Log-odds beyond which a view may label pages for the other (19 to 1).
SURE = 3.0
PENALTIES = {"text": 1e-5, "metadata": 1e-2}


def _page(docs: DataFrame, id_col: str, text_col: str, metadata_cols: tuple[str, ...]) -> DataFrame:
    """``id``, ``text`` and ``metadata`` of the documents that have an id."""
    metadata = F.struct(*[F.col(c).alias(f"m{i}") for i, c in enumerate(metadata_cols)])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), metadata.alias("metadata")).where("id is not null")


def _views(batches):
    """Batches of pages with both views' features, a bounded number of rows at a time."""
    for whole in batches:
        for i in range(0, whole.num_rows, ROWS_OF_FEATURES):
            batch = whole.slice(i, ROWS_OF_FEATURES)
            yield batch, text_features(batch.column("text")), metadata_features(batch.column("metadata").flatten())


def _features(pages: DataFrame, drawn: DataFrame) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Id, label and both views' features of the ``drawn`` pages (``id``, ``label``), a bounded number."""

    def see(batches):
        for batch, text, metadata in _views(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(list(text), pa.list_(pa.float32())),
                                              pa.array(list(metadata), pa.list_(pa.float32()))], ["id", "label", "text", "metadata"])

    seen = (pages.join(F.broadcast(drawn), "id").select("id", "label", "text", "metadata")
                 .mapInArrow(see, "id long, label int, text array<float>, metadata array<float>").toArrow())
    rows = len(seen)
    return (seen.column("id").to_numpy(), seen.column("label").to_numpy(),
            {c: seen.column(c).combine_chunks().flatten().to_numpy().reshape(rows, -1) if rows else None for c in PENALTIES})


def _surest(pages: DataFrame, known: DataFrame, models: dict[str, LinearModel], wanted: dict[int, int],
            taken: dict[str, set[int]]) -> dict[str, dict[int, int]]:
    """Labels that each view gives the other: of all ``pages`` not ``known``, the ``wanted`` number that it is surest of, by label.

    Pages with the same odds in both views are copies for this purpose, and one
    of them is enough.  ``taken`` names the pages that a view has had before.
    """

    def judge(batches):
        for batch, text, metadata in _views(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(models["text"].log_odds(text).astype(np.float64)),
                                              pa.array(models["metadata"].log_odds(metadata).astype(np.float64))], ["id", "text", "metadata"])

    odds = pages.mapInArrow(judge, "id long, text double, metadata double").where(f"abs(text) > {SURE} or abs(metadata) > {SURE}")
    odds = stored(odds.join(known, "id", "left_anti").groupBy("text", "metadata").agg(F.min("id").alias("id")), "sure-pages")
    given: dict[str, dict[int, int]] = {}
    for teacher, pupil in (("text", "metadata"), ("metadata", "text")):
        given[pupil] = {}
        for label, number in wanted.items():
            sure = F.col(teacher) * (1 if label else -1)
            best = odds.where(sure > SURE).orderBy(sure.desc(), F.xxhash64("id")).limit(number + len(taken[pupil])).select("id").collect()
            given[pupil] |= dict.fromkeys([r.id for r in best if r.id not in taken[pupil]][:number], label)
    return given


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = 6000, rounds: int = 2, per_round: int = 800,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          metadata_cols: tuple[str, ...] = ("source", "lang", "n_chars")) -> QualityModel | None:
    """Fit on about ``most_labelled`` labelled documents and the surest of all others.

    The labelled sample is taken by a hash of the id.  ``labels`` has ``id_col``
    and ``label_col`` (1 good, 0 bad); null labels and ids are left out, and an
    id with several labels counts with the largest.  In each round, both views
    judge every document without a label, and each hands the ``per_round`` it is
    surest of to the other.  Returns None unless both labels occur.
    """
    keep_batches_small(docs.sparkSession)
    known = labels.where(f"`{id_col}` is not null and `{label_col}` in (0, 1)").groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).cast("int").alias("label"))
    share = min(1.0, most_labelled / max(labels.count(), 1))
    pages = _page(docs, id_col, text_col, metadata_cols)
    ids, label, views = _features(pages, known.where(F.pmod(F.xxhash64("id"), F.lit(BUCKETS)) < int(BUCKETS * share)))
    order = np.argsort(ids, kind="stable")
    order = order[np.random.default_rng(0).permutation(len(order))]  # in case labels follow ids
    held = np.zeros(len(order), bool)
    held[order[3::4]] = True
    if min((label[held] == 1).sum(), (label[held] == 0).sum(), (label[~held] == 1).sum(), (label[~held] == 0).sum()) == 0:
        return None
    good = (label == 1).mean()
    own = {c: (views[c][~held], label[~held] == 1) for c in PENALTIES}
    models = {c: fit(*own[c], PENALTIES[c]) for c in PENALTIES}
    taken = {c: set() for c in PENALTIES}
    for _ in range(rounds):
        given = _surest(pages, known, models, {1: max(1, round(per_round * good)), 0: max(1, round(per_round * (1 - good)))}, taken)
        for pupil, marks in given.items():
            if marks:
                drawn = docs.sparkSession.createDataFrame(list(marks.items()), "id long, label int")
                _, more, seen = _features(pages, drawn)
                own[pupil] = np.concatenate([own[pupil][0], seen[pupil]]), np.concatenate([own[pupil][1], more == 1])
                taken[pupil] |= set(marks)
        models = {c: fit(*own[c], PENALTIES[c]) for c in PENALTIES}
    text, metadata = (calibrate(models[c], views[c][held], label[held] == 1) for c in PENALTIES)
    return QualityModel(text, metadata, float(np.log(good / (1 - good))), tuple(metadata_cols))


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_score``, ``metadata_score`` and ``quality_score``, chances of a good page from 0 to 1.

    Every row is scored, its whole text and its metadata; null counts as an
    empty text and as a metadata value of its own.  Without a model all three
    are null.  Columns of these names are replaced, the others stay.
    """
    names = ("text_score", "metadata_score", "quality_score")
    if model is None:
        return docs.withColumns({n: F.lit(None).cast("double") for n in names})
    keep_batches_small(docs.sparkSession)

    @F.arrow_udf("text_score double, metadata_score double, quality_score double")
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        text = np.concatenate([model.text.log_odds(text_features(texts.slice(i, ROWS_OF_FEATURES)))
                               for i in range(0, max(len(texts), 1), ROWS_OF_FEATURES)])
        meta = model.metadata.log_odds(metadata_features(metadata.flatten()))
        chances = [1 / (1 + np.exp(-np.clip(x, -50, 50))) for x in (text, meta, text + meta - model.prior)]
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in chances], list(names))

    metadata = F.struct(*[F.col(c).alias(f"m{i}") for i, c in enumerate(model.metadata_cols)])
    result = unused_name(docs, "quality")
    scored = docs.withColumn(result, score(F.col(text_col), metadata))
    return scored.withColumns({n: F.col(result)[n] for n in names}).drop(result)
