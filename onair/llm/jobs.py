"""The corpus operators applied to the tables of a folder; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onair.llm import language_id, quality
from onair.llm.nearest import largest_inner_products
from onair.llm.packing import pack
from onair.llm.pieces import decode_pieces, encode_pieces
from onair.llm.resampling import rank_by_likeness
from onair.llm.shards import write_shards
from onair.llm.simhash import near_duplicates
from onair.llm.site_lines import drop_site_lines
from onair.llm.token_store import ids_crc32, read_token_ids, write_token_ids
from onair.llm.url_rules import judge_urls
from onair.session import scratch_path
from onair.sources.tables import table_path

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, trained on two thirds of the documents.

    Documents whose CRC-32 of the id leaves 1 when divided by 3 are held out
    of training, so their predictions show the accuracy on unseen text.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors by inner product for every hundredth vector, in steps of 1/1024 per component."""
    steps = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = _table(spark, folder, "embeddings").where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return largest_inner_products(vectors, vectors.where("id % 100 = 0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by the crawl's host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as ORC token files and report each document's place and checksum from them."""
    path = scratch_path(spark, "token-ids")
    write_token_ids(_table(spark, folder, "documents"), path)
    return read_token_ids(spark, path).withColumn("ids_crc32", ids_crc32("ids")).drop("ids")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as counts and digests."""
    encoded = encode_pieces(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return decode_pieces(encoded).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents as training sequences of binary length, with a checksum each."""
    return pack(_table(spark, folder, "documents")).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality, by its text, its metadata and both."""
    docs = _table(spark, folder, "documents")
    return quality.score_quality(docs, quality.train(docs, _table(spark, folder, "labels"))).drop("text")


def documents_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across their source."""
    return drop_site_lines(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as eight shards of nearly equal bytes and report each one's place."""
    written = write_shards(_table(spark, folder, "documents"), scratch_path(spark, "shards"))
    return written.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                          F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Rank a quarter of the documents, drawn with preference for those that read like the benchmark."""
    return rank_by_likeness(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
