"""Helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path, ship_package

#: Texts handed to Python code at a time, in bytes; bounds a worker's memory.
BATCH_BYTES = 8 << 20


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it
    back. This ends its lineage, and a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, ready for Python operators."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, *others: str) -> DataFrame:
    """``(doc_id, text)`` and ``others`` of every row with an id; a null text is
    empty. Ready for Python operators."""
    ship_package(docs.sparkSession)
    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *others)


def text_bytes(docs: DataFrame) -> int:
    """Total bytes of text, to size partitions by."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text",
                  limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of ``column``, or of
    one row where a single value is longer."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).to_pylist()
        start = total = 0
        for row, size in enumerate(sizes):
            if total and total + (size or 0) > limit:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size or 0
        if start < len(sizes):
            yield batch.slice(start)
    release_memory()


def release_memory() -> None:
    """Give back what earlier work in this Python process has freed. Spark uses
    its Python workers again, and allocators keep freed memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tokenizer_file(path: str | None) -> str:
    """``path``, or the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def splitters(df: DataFrame, column: str, parts: int, per_part: int = 64) -> list:
    """Values that cut ``column`` into up to ``parts`` ranges of about as many
    rows. The sample they come from is chosen by hash: it is the same on every
    run over the same rows, and ``parts * per_part`` rows at most."""
    sample = (df.select(column).where(F.col(column).isNotNull())
              .orderBy(F.xxhash64(column), column).limit(parts * per_part))
    values = sorted(row[0] for row in sample.collect())
    return sorted({values[i * len(values) // parts] for i in range(1, parts)}) if values else []
