"""Draw the documents that look most like a target text collection.

Every text is a bag of hashed word runs.  A bucket gains weight where the
target uses it more than the corpus does; a document's weight is the mean gain
of its runs.  Gumbel noise on top of the weights turns "the highest scores"
into sampling without replacement, in proportion to the exponential of the weight.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from onair.llm.batches import filled, keep_batches_small, slices
from onair.operators.numbering import dense_number
from onair.session import stored

# Words are runs of ASCII digits, lower-case ASCII letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Longer texts are split in parts of about so many characters, which bounds the words held at once.
PART_CHARS = 1 << 20
MOST_BUCKETS = 1 << 16

HASHED = "id long, words long, buckets binary"


def run_hashes(text: str, split: pre_tokenizers.Split, longest: int) -> tuple[int, np.ndarray]:
    """Number of words in a text with single gaps, and the CRC-32 of each run of 1 to ``longest`` words.

    The window between the end offsets of two neighbours is a space and the
    second word, so it carries the checksum of a run on to the next longer one.
    """
    words, hashes, start, done, known = 0, [np.zeros(0, np.uint32)], 0, 0, 0
    while done < len(text):
        cut = text.find(" ", done + PART_CHARS)
        done = len(text) if cut < 0 else cut + 1
        part = PreTokenizedString(text[start:done])
        split.pre_tokenize(part)
        places, data = [place for _, place, _ in part.get_splits("original", "byte")], text[start:done].encode()
        runs = [crc32(data[s:e]) for s, e in places]
        following = [data[a:b] for (_, a), (_, b) in zip(places, places[1:])]
        for more in range(longest):  # runs within the words known from the part before were counted there
            runs = list(map(crc32, following[more - 1:], runs)) if more else runs
            hashes.append(np.array(runs[max(0, known - more):], np.uint32))
        words += len(places) - known
        known = min(longest - 1, len(places))
        start = done - len(data[places[-known][0]:].decode()) if known else done
    return words, np.concatenate(hashes)


def hash_runs(docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """``id``, number of ``words`` and the ``buckets`` of all word runs, as 16-bit numbers, of every whole text."""
    keep_batches_small(docs.sparkSession)

    def hashed(batches):
        split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        for batch in batches:
            texts = filled(batch.column("text"))
            for lo, hi in slices(texts):
                plain = pc.replace_substring_regex(pc.ascii_lower(texts.slice(lo, hi - lo)), GAP, " ")
                found = [run_hashes(text.as_py(), split, longest) for text in plain]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(lo, hi - lo), pa.array([n for n, _ in found], pa.int64()),
                    pa.array([(h % buckets).astype("<u2").tobytes() for _, h in found], pa.binary())], ["id", "words", "buckets"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(hashed, HASHED)


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall in each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            runs = np.frombuffer(b"".join(batch.column("buckets").to_pylist()), "<u2")
            total += np.bincount(runs, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "runs"])

    counts = np.zeros(buckets, np.int64)
    for bucket, runs in hashed.select("buckets").mapInArrow(count, "bucket int, runs long").groupBy("bucket").agg(F.sum("runs")).collect():
        counts[bucket] = runs
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the smoothed shares that each bucket has in target and corpus, rounded down."""
    size, own, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (own + size) / ((s + 1) * (wanted + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(id_: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw, rounded down, that depends on the id and ``seed`` alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_by_likeness(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
                     longest: int = 2, buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weight, noisy score and, where drawn, rank of every document against the texts of ``target``.

    Of the documents with ``least_words`` or more, ``percent`` of a hundred are
    drawn: those with the highest scores, ties by the smaller id.  ``rank`` is
    null for the others.  A null or empty text has no features and weight 0;
    rows that repeat an id are ranked each on its own; an empty target favours
    no text but rare words.  Returns the id column and ``n_features``,
    ``weight``, ``score`` and ``rank``; other columns are ignored.  Texts are
    read once: later passes use two bytes for each word run.
    """
    if not 0 < buckets <= MOST_BUCKETS:
        raise ValueError(f"buckets must be between 1 and {MOST_BUCKETS}")
    hashed = stored(hash_runs(docs, id_col, text_col, longest, buckets), "word-runs")
    wanted = hash_runs(target.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), "id", "text", longest, buckets)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))

    @F.arrow_udf("long")
    def weight(runs: pa.Array) -> pa.Array:
        found = (np.frombuffer(one.as_buffer(), "<u2") for one in runs)
        return pa.array([int(gains[r].sum()) // len(r) if len(r) else 0 for r in found], pa.int64())

    scored = hashed.select("id", "words", (F.octet_length("buckets") / 2).cast("long").alias("n_features"), weight("buckets").alias("weight"))
    scored = stored(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "scores")
    eligible = scored.where(F.col("words") >= least_words)
    drawn = eligible.count() * percent // 100
    ranked = dense_number(eligible, [F.desc("score"), F.asc("id")], "rank").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    short = scored.where(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def drawn_documents(docs: DataFrame, ranked: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The whole rows of the documents that :func:`rank_by_likeness` drew."""
    return docs.join(ranked.where("rank is not null").select(id_col), id_col, "left_semi")
