"""One function of ``(spark, folder)`` for each corpus job: the operator over
its whole table, with what it returns condensed to sizes and digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe, exact_dedup, language_id, line_dedup, ngram_join, packing, quality_rules, suffix_dedup, url_filter, vector_search, warc,
)
from ledgerlens.llm.common import read_table
from ledgerlens.session import scratch_path


#: Rules of ``judged_urls``.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones already have."""
    kept = suffix_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each document, white space aside."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = vector_search.scaled(read_table(spark, folder, "embeddings"))
    return vector_search.top_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    kept = line_dedup.drop_common_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive of all pages, as read back from it."""
    archive = scratch_path(spark, f"archive-{uuid.uuid4().hex}")
    warc.write_archive(read_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of ids and decoded texts."""
    decoded = bpe.decode_documents(bpe.encode_documents(read_table(spark, folder, "documents")))
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's standing."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.train_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document is in, and its links there."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from the table ``labels`` but for a fifth
    of it. From a score of 0.3 on, a document counts as good."""
    statistics = quality_rules.with_statistics(read_table(spark, folder, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    ensemble = quality_rules.learn_rules(statistics.join(labels, "doc_id"))
    scored = statistics.select("doc_id", held_out.alias("held_out"), ensemble.score().alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))
