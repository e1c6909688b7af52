"""SentencePiece encoding and decoding of whole texts.

In a BPE model whose only pieces with an inner or final whitespace marker are
runs of markers, no piece crosses from a word into the next marker.  A text is
then a row of marked words, each distinct one is segmented once, and the ids
are joined back by position.  A run of spaces goes with the word behind it.
Only texts that hold the marker itself go through the library whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.llm.batches import filled, keep_batches_small, slices
from onair.llm.chunks import ChunkTable, packed, read_model

MARK = "▁"
#: Spaces that do not stand alone between two words.
UNEVEN = "^ |  | $"


@lru_cache(maxsize=2)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def _table(model: bytes) -> ChunkTable:
    processor = _processor(model)
    crossing = [p for p in map(processor.id_to_piece, range(processor.get_piece_size()))
                if MARK in p[1:] and p.strip(MARK)]
    if crossing:
        raise ValueError(f"pieces of this model cross whitespace markers: {crossing[:5]}")
    return ChunkTable(lambda words: packed(processor.encode(words, num_threads=1)))


@lru_cache(maxsize=2)
def _last_space(model: bytes) -> list[int]:
    """Ids of a single space that ends a text."""
    word, spaced = _processor(model).encode(["a", "a "], num_threads=1)
    return spaced[len(word):]


def _encode(texts: pa.Array, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after the other, and the texts' offsets among them."""
    whole = pc.match_substring(texts, MARK)
    even = pc.if_else(whole, "", texts)
    if pc.any(pc.match_substring_regex(even, UNEVEN)).as_py():
        # Each chunk gets one marker from the library: the first space of the run before it.
        ids, offsets = _table(model).encode(pc.split_pattern(pc.replace_substring_regex(even, "([^ ]) ", rf"\1{MARK}"), MARK))
        spaced, last = pc.match_substring_regex(even, "[^ ] $").to_numpy(zero_copy_only=False), _last_space(model)
        ids = np.insert(ids, np.repeat(offsets[1:][spaced], len(last)), np.tile(last, spaced.sum()))
        offsets = offsets + len(last) * np.concatenate([[0], np.cumsum(spaced)])
    else:
        ids, offsets = _table(model).encode(pc.split_pattern(even, " "))
    if pc.any(whole).as_py():
        rows = np.split(ids, offsets[1:-1])
        for row in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            rows[row] = np.array(_processor(model).encode(texts[row].as_py()), "<u4")
        ids, offsets = np.concatenate(rows), np.concatenate([[0], np.cumsum(list(map(len, rows)))])
    return ids, offsets


def encode_pieces(docs: DataFrame, model_file: str | None = None, text_col: str = "text",
                  into: str = "piece_ids") -> DataFrame:
    """``docs`` with each whole text's ids in ``into``: the library's own ids and the end id.

    A null or empty text is its end id alone.  A column already named ``into``
    is replaced; the other columns stay as they are.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)
    model = spark.sparkContext.broadcast(read_model(model_file, "piece_bpe_32k.model"))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        texts, lists, end_id = filled(texts), [], _processor(model.value).eos_id()
        for lo, hi in slices(texts):
            ids, offsets = _encode(texts.slice(lo, hi - lo), model.value)
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            lists.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32))))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(into, encode(F.col(text_col)))


def decode_pieces(encoded: DataFrame, model_file: str | None = None, ids_col: str = "piece_ids",
                  into: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the library decodes from each row's ids; null ids give null."""
    spark = encoded.sparkSession
    keep_batches_small(spark)
    model = spark.sparkContext.broadcast(read_model(model_file, "piece_bpe_32k.model"))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        decode_one = _processor(model.value).decode
        return pa.array([None if row is None else decode_one(row) if row else "" for row in ids.to_pylist()], pa.string())

    return encoded.withColumn(into, decode(F.col(ids_col)))
