"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept, and all but the last return
the columns of ``documents``. Documents without an id are left out.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, stored
from ledgerlens.llm.exact_dedup import exact_duplicates
from ledgerlens.llm.language_id import in_some_language, train_language_model
from ledgerlens.llm.ngram_join import near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.suffix_dedup import remove_repeated_passages, whole_characters
from ledgerlens.session import ship_package

#: Columns that the stages use; others only pass through them.
KNOWN_COLUMNS = ("doc_id", "text", "lang", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _keeping_columns(stage: Stage) -> Stage:
    """``stage`` for documents with any further columns. They go by other names
    meanwhile, so that none is taken for one of the stage's own."""
    @functools.wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [c if c in KNOWN_COLUMNS else f"column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), folder).toDF(*docs.columns)
    return kept


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``row`` for each row, since rows can share an id."""
    return stored(docs.where("doc_id is not null").withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def _first_of_each(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The row with the smallest id of each class in ``classes (row, class)``; of
    rows that share this id, one chosen by its text. ``docs`` are numbered."""
    place = docs.select("row", F.struct("doc_id", F.xxhash64("text").alias("text"), "row").alias("place"))
    first = classes.join(place, "row").groupBy("class").agg(F.min("place").alias("first")).select("first.row")
    dropped = docs.select("row").join(first, "row", "left_anti")
    return docs.join(dropped, "row", "left_anti").drop("row")


@_keeping_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: those that are null or have no letter. No
    document needs a label for that."""
    ship_package(spark)
    return in_some_language(docs.where("doc_id is not null"), train_language_model(docs))


@_keeping_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of the documents that are equal but for white space, and one
    of the rows that repeat it."""
    ship_package(spark)
    rows = _numbered(docs)
    found = exact_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    return _first_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("class")))


@_keeping_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    ship_package(spark)
    rows = _numbered(docs)
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    return _first_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("class_id").alias("class")))


@_keeping_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out what earlier documents already have. Characters that a cut splits
    go as well, and documents of which nothing is left."""
    ship_package(spark)
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeated_passages(docs, *others).withColumn("text", whole_characters("kept")).where("text <> ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of every document's pieces, and their place in sequences of 2048
    tokens. A sequence's pieces follow each other in one partition."""
    # Tokens move once, to their sequence.
    return pack_documents(docs).repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``. What a stage returns is
    written out before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
