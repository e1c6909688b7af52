"""Near-duplicate documents by SimHash fingerprints and a covering code.

Fingerprints of 64 bits link when at most four bits differ.  The bits fall
into six blocks, and six triples of blocks are chosen such that any four
differences leave some triple with one at most.  On the bits of each triple a
Hamming code gives the anchors: every fingerprint has one anchor within
distance 1 (the covering radius), and is copied to all anchors within distance
2 (radius plus the one difference) that a neighbour can have.  Two linked fingerprints therefore meet at
the anchor of either one, and only rows of one anchor are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.llm.batches import filled, keep_batches_small
from onair.operators.graphs import connected_components
from onair.session import stored

#: Bits of the six blocks, and the triples of blocks that are compared.
BLOCKS = [range(0, 11), range(11, 22), range(22, 33), range(33, 44), range(44, 54), range(54, 64)]
TRIPLES = [(0, 1, 2), (0, 1, 3), (0, 4, 5), (1, 4, 5), (2, 3, 4), (2, 3, 5)]
MOST_BITS = 4
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, words_per_shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles; 0 if it has no word.

    Words stand between ASCII white space, with A-Z in lower case.  A bit is 1
    if it is set in more than half of the shingles' XXH64 values (seed 42).
    Repeated shingles count each time; fewer words than a shingle needs are
    one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(words_per_shingle, len(words))
    n = len(words) - k + 1
    start = np.concatenate([[0], end[:-1] + 1])[:n].tolist()
    end = end[k - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, n, SHINGLES_AT_ONCE):
        some = [digest(joined[a:b], 42) for a, b in zip(start[i:i + SHINGLES_AT_ONCE], end[i:i + SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(some, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _code(triple: tuple[int, ...]) -> tuple[int, list[int], list[int], list[list[int]]]:
    """Of a triple: its bits, the parity checks, and by syndrome the flips to the nearest and to all near anchors.

    The first 31 bits carry the perfect Hamming code; the rest are kept as they are.
    """
    bits = [1 << b for block in triple for b in BLOCKS[block]]
    coded, plain = bits[:31], bits[31:]
    checks = [sum(bit for i, bit in enumerate(coded, 1) if i >> k & 1) for k in range(5)]
    flip = [0, *coded]
    near = []
    for s in range(32):
        pairs = [flip[i] | flip[i ^ s] for i in range(1, 32) if i < i ^ s] if s else []
        near.append([flip[s], *(flip[s] | p for p in plain), *pairs])
    return sum(bits), checks, flip, near


def _coded(classes: DataFrame) -> DataFrame:
    """Each class once per triple ``t``: its bits there (``own``), and the flips to its ``nearest`` and to all ``near`` anchors.

    The flips depend on the triple and the syndrome alone, so they come from a table of 192 rows.
    """
    long = lambda x: F.lit(_signed(x)).cast("long")
    rows, places = [], []
    for t, (mask, checks, flip, near) in enumerate(map(_code, TRIPLES)):
        odd = [F.bit_count(F.col("fp").bitwiseAND(long(c))) % 2 * (1 << k) for k, c in enumerate(checks)]
        places.append(F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(long(mask)).alias("own"),
                               sum(odd[1:], odd[0]).cast("int").alias("syndrome")))
        rows += [(t, s, _signed(flip[s]), [_signed(x) for x in near[s]]) for s in range(32)]
    codes = classes.sparkSession.createDataFrame(rows, "t int, syndrome int, nearest long, near array<long>")
    return (classes.select("fp", "node", F.explode(F.array(*places)).alias("at")).select("fp", "node", "at.*")
                   .join(F.broadcast(codes), ["t", "syndrome"]))


def links(classes: DataFrame) -> DataFrame:
    """Pairs ``u``, ``v`` of representatives whose fingerprints differ in at most four bits.

    ``classes`` has one row per distinct fingerprint: ``fp`` and ``node``.  A
    pair may appear once for each triple of blocks in which it meets.
    """
    coded = _coded(classes)
    home = coded.select("t", F.col("own").bitwiseXOR(F.col("nearest")).alias("anchor"), "fp", "node")
    copy = (coded.select("t", "own", F.explode("near").alias("flips"), F.col("fp").alias("fp2"), F.col("node").alias("node2"))
                 .select("t", F.col("own").bitwiseXOR(F.col("flips")).alias("anchor"), "fp2", "node2"))
    near = (F.col("fp") < F.col("fp2")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= MOST_BITS)
    return home.join(copy, ["t", "anchor"]).where(near).select(F.col("node").alias("u"), F.col("node2").alias("v"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    A component holds all documents that links join, directly or through
    others; its id is its smallest ``doc_id``.  Null and empty texts have
    fingerprint zero and link like any other.  Rows that repeat an id are kept
    and share a component if their texts link.  Rows without an id get a
    fingerprint and the component of its equals, null if none has an id.
    Documents with equal fingerprints are compared as one.
    """
    keep_batches_small(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        made = np.array([fingerprint(t, words_per_shingle) for t in filled(texts).to_pylist()], np.uint64)
        return pa.array(made.view(np.int64))

    prints = stored(docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col)).alias("fp")), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "classes")
    named = classes.where("node is not null")
    found = connected_components(named.select("node"), links(named))
    of_class = stored(classes.join(found, "node", "left").select("fp", "component_id"), "components")
    return prints.join(of_class, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
