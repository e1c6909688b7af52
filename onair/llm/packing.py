"""Training sequences without padding: documents cut into pieces of binary length.

A document of n tokens becomes the pieces of n's binary form (13 tokens: 8, 4
and 1), with as many of the longest length as fit.  Every piece is a sequence
of its own, so none crosses documents, and sequences of one length form a
bucket from which uniform batches are drawn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.llm.batches import keep_batches_small
from onair.llm.chunks import checksums, encode_words, read_model, word_table

PACKED = ("doc_id long, start long, length long, bucket int, doc_tokens long, "
          "sequence_id long, offset long, ids array<int>, ids_crc32 long")


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Piece lengths of a document, longest first: powers of two up to ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, model_file: str | None = None, end_id: int = 2, longest: int = 4096,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of every whole text, with its token ``ids``, their CRC-32 and its bucket (log2 of its length).

    ``longest`` is a power of two.  ``start`` counts the document's tokens
    before the piece.  A null or empty text is one piece, its end id; repeated
    rows are packed each on its own.  Other columns are ignored.  Nothing is
    shuffled: pieces of one length share a ``bucket`` wherever they lie.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    spark = docs.sparkSession
    keep_batches_small(spark)
    model = spark.sparkContext.broadcast(read_model(model_file, "word_bpe_49k.json"))

    def cut(batches):
        sequence, table = TaskContext.get().partitionId() << 40, word_table(model.value)
        for batch in batches:
            for lo, ids, offsets in encode_words(batch.column("text"), table, end_id):
                tokens = np.diff(offsets)
                pieces = [binary_lengths(n, longest) for n in tokens.tolist()]
                count = np.fromiter(map(len, pieces), np.int64, len(pieces))
                length = np.fromiter((x for p in pieces for x in p), np.int64, int(count.sum()))
                end = np.cumsum(length)
                row = np.repeat(np.arange(len(pieces)), count)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(lo, len(pieces)).take(pa.array(row)),
                    pa.array(end - length - offsets[row]), pa.array(length),
                    pa.array(np.log2(length).astype(np.int32)), pa.array(tokens[row]),
                    pa.array(sequence + np.arange(len(length))), pa.array(np.zeros(len(length), np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], end]).astype(np.int32)),
                                             pa.array(ids.view(np.int32))),
                    pa.array(checksums(ids, np.concatenate([[0], end])), pa.int64()),
                ], ["doc_id", "start", "length", "bucket", "doc_tokens", "sequence_id", "offset", "ids", "ids_crc32"])
                sequence += len(length)
        table.forget()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, PACKED)
