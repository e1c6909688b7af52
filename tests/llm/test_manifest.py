"""Merkle manifests against trees built row by row."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from onair.llm.manifest import build_manifest, fold_proof, leaf_hash, proof_digest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(digests, fanout):
    """Root over the digests, and the siblings of each on its way there."""
    ways, level = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(level) > 1:
        runs = [level[a:a + fanout] for a in range(0, len(level), fanout)]
        for run in runs:
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    ways[leaf] += [d for d, _ in run[:k]] + [d for d, _ in run[k + 1:]]
        level = [(_hash(*(d for d, _ in run)), [i for _, leaves in run for i in leaves]) for run in runs]
    return level[0][0], ways


@pytest.mark.parametrize("fanout, rows", [(8, 150), (2, 40), (8, 1)])
def test_roots_and_proofs_match_a_plain_tree(spark, fanout, rows):
    langs = ["de", None, "é", "z", "de", "de"]
    table = [(i if i % 50 else None, langs[i * i % 6], f"text {i}" if i % 7 else None) for i in range(rows)]
    table += [(3, "de", "text 3")] * 2 * (rows > 1)  # a repeated row
    table += [(i, f"l{i}", "") for i in range(20) if rows > 1]
    docs = spark.createDataFrame(table, "doc_id long, lang string, root string").repartition(5)
    docs = docs.withColumn("leaf", leaf_hash(F.col("doc_id"), F.col("root"))).withColumn("tree", F.lit(1))
    found = build_manifest(docs, "lang", "doc_id", fanout=fanout)
    assert found.columns == ["doc_id", "lang", "leaf", "tree", "subroot", "root", "proof"]
    found = found.withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).withColumn("siblings", proof_digest(F.col("proof"))).collect()

    said = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, lang, text in table:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, _hash(said(doc_id), said(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in order]
    root, tops = _tree([subroot for subroot, _ in trees], fanout)
    want = sorted((leaf, subroot, root, root, _hash(*way, *top)) for g, (subroot, ways), top in zip(order, trees, tops)
                  for (*_, leaf), way in zip(sorted(groups[g]), ways))
    assert sorted((r.leaf, r.subroot, r.root, r.folded, r.siblings) for r in found) == want


def test_changed_rows_do_not_lead_to_the_root_and_empty_tables_have_none(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), leaf_hash(F.col("id")).alias("leaf"))
    found = build_manifest(docs, "lang", "doc_id").select(
        "doc_id", "root", fold_proof(leaf_hash(F.when(F.col("doc_id") != 7, F.col("doc_id"))), F.col("proof")).alias("folded")).collect()
    assert [r.doc_id for r in found if r.folded != r.root] == [7]
    assert build_manifest(docs.limit(0), "lang", "doc_id").collect() == []
