"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run``
stores it and hands it to the next stage.  ``folder`` holds the labels that the
quality classifier learns from.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onair.llm import language_id, quality
from onair.llm.packing import pack
from onair.llm.simhash import near_duplicates
from onair.llm.site_lines import drop_site_lines
from onair.session import stored
from onair.sources.tables import table_path

LEAST_QUALITY = 0.5
LEAST_CERTAINTY = 0.5
#: A text may cost this many times the bits a byte of nearly all held-out texts of its language, and some bits more.
MOST_SURPRISE = 1.5
SPARE_BITS = 64


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely bad than good; without labels of both kinds all stay."""
    model = quality.train(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = quality.score_quality(docs, model)
    return scored.where(F.coalesce(F.col("quality_score") >= LEAST_QUALITY, F.lit(True))).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, those that no language explains better than the others together, and those in none of them.

    A text in a language without labels still has a best one among the others,
    but costs far more bits than that language's own texts.  The usual cost is
    measured on a tenth of the labelled documents, which the model never saw.
    """
    held = F.pmod(F.hash("doc_id"), F.lit(10)) == 0
    model = spark.sparkContext.broadcast(language_id.train(docs.where(~held)))
    usual = (language_id.identify(docs.where(held & F.col("lang").isNotNull()), model).where("lang = lang_pred")
                        .groupBy("lang").agg(F.percentile_approx("bits_per_byte", 0.99).alias("bits")).collect())
    limits = F.create_map(*[F.lit(x) for r in usual for x in (r.lang, MOST_SURPRISE * r.bits)]) if usual else None
    found = language_id.identify(docs, model)
    fits = F.lit(True) if limits is None else F.coalesce(
        F.col("bits_per_byte") <= F.element_at(limits, F.col("lang_pred")) + SPARE_BITS / F.octet_length("text"), F.lit(True))
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY) & fits).select(docs.columns)


def cut_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that recur across a source, and count the characters that remain."""
    cut = drop_site_lines(docs)
    length = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate component: the one with the smallest id, or any if none has an id."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    members = near_duplicates(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    members = stored(members.join(rows.select("_row", "doc_id"), "_row").select("_row", "component_id", order.alias("order")), "members")
    first = members.groupBy("component_id").agg(F.min("order").getField("_row").alias("first"))
    copies = members.join(first, "component_id").where("_row <> first").select("_row")
    return rows.join(stored(copies, "copies"), "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents as sequences of binary length."""
    return pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("site lines", cut_site_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
