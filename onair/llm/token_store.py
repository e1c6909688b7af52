"""Token ids of a corpus as ORC files, in ascending order of document id.

ORC fits integer sequences: run-length encoding packs the ids, row indexes and
stripe statistics let a reader skip to a range of documents, Bloom filters
answer for single ids, and stripes are read in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onair.llm.batches import keep_batches_small
from onair.llm.chunks import checksums, encode_words, read_model, word_table

STORED = "part int, part_start long, doc_id long, n_tokens long, ids array<int>"
ORC = {"orc.create.index": "true", "orc.row.index.stride": "1000", "orc.bloom.filter.columns": "doc_id",
       "orc.bloom.filter.fpp": "0.01", "orc.stripe.size": str(64 << 20), "compression": "zstd"}


def write_token_ids(docs: DataFrame, path: str, model_file: str | None = None, end_id: int = 1,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids under ``path``.

    Files follow ascending document ids.  A null or empty text is its end id
    alone; rows that repeat an id all stay, ordered by text; rows without an
    id come first.  Other columns are ignored.  Only texts are shuffled, once:
    ranges of ids are sorted first and tokenized as they are written.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)
    model = spark.sparkContext.broadcast(read_model(model_file, "word_bpe_49k.json"))

    def encode(batches):
        part, start, table = TaskContext.get().partitionId(), 0, word_table(model.value)
        for batch in batches:
            for lo, ids, offsets in encode_words(batch.column("text"), table, end_id):
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, part, np.int32)), pa.array(start + offsets[:-1]),
                    batch.column("doc_id").slice(lo, n), pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32))),
                ], ["part", "part_start", "doc_id", "n_tokens", "ids"])
                start += int(offsets[-1])
        table.forget()

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(encode, STORED)
         .write.options(**ORC).orc(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` of a written corpus.

    A filter on ``doc_id`` reaches the files, so that only matching stripes
    and row groups are read.  The offsets need one row per written file.
    """
    stored = spark.read.schema(STORED).orc(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.selectExpr("part", "sum(size) over (order by part) - size as before")
    return stored.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids as little-endian 32-bit integers."""
    return pa.array(checksums(ids.values.to_numpy().view(np.uint32), ids.offsets.to_numpy()), pa.int64())
