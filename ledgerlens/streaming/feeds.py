"""The four raw feeds as one tagged stream, and the table of received rows.

Each feed is read as a file stream with the schema of its table. The four are
unioned into one stream of text fields tagged with their source, so batches
may interleave feeds in any way. Every micro-batch is appended to a received
table under its batch id; a replayed batch overwrites its own partition, so a
restart neither loses nor doubles rows. Results are recomputed from received
rows for the keys a batch touches only.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.plans.incremental import dynamic_partition_overwrite
from ledgerlens.session import configure, scratch_path
from ledgerlens.sources import RAW_TABLES, RawSources, resolve_schema, write_table

# Raw columns of each feed, in order, carried as text fields f1..f3.
FEED_COLUMNS = {
    "account_created": ("account_id_hashed", "user_id_hashed", "account_type", "created_ts"),
    "account_closed": ("account_id_hashed", "closed_ts"),
    "account_reopened": ("account_id_hashed", "reopened_ts"),
    "account_transactions": ("account_id_hashed", "date", "transactions_num"),
}
FIELDS = ("f1", "f2", "f3")
RECEIVED_COLUMNS = ["source", "account_id_hashed", *FIELDS, "batch_id"]
RECEIVED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RECEIVED_COLUMNS[:-1]] + [T.StructField("batch_id", T.LongType())]
)
RUN_ID_PROPERTY = "ledgerlens.stream_run_id"


def _feed_path(location: str, table: str) -> str:
    return os.path.join(location, f"{table}.parquet")


def feed_stream(spark: SparkSession, location: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """One raw table as a file stream, tagged and flattened to text fields."""
    path = _feed_path(location, table)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_name = f"{table}.parquet"
    if any(f.rstrip("/").endswith("/" + file_name) for f in batch.inputFiles()):
        # A table stored as one file: a file stream needs a folder, so watch
        # the parent folder for that file name only.
        stream = reader.option("pathGlobFilter", file_name).parquet(location)
    else:
        stream = reader.parquet(path)
    rest = [c for c in FEED_COLUMNS[table] if c != "account_id_hashed"]
    fields = [stream[c].try_cast("string").alias(f) for c, f in zip(rest, FIELDS)]
    fields += [F.lit(None).cast("string").alias(f) for f in FIELDS[len(rest):]]
    return stream.select(F.lit(table).alias("source"), stream["account_id_hashed"].try_cast("string").alias(
        "account_id_hashed"), *fields)


def feeds_stream(spark: SparkSession, location: str, tables: Sequence[str] = RAW_TABLES,
                 files_per_batch: int | None = None) -> DataFrame:
    streams = [feed_stream(spark, location, t, files_per_batch) for t in tables]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def received_name(spark: SparkSession, table: str, schema: str | None) -> str:
    return f"`{resolve_schema(spark, schema)}`.`{table}`"


def store_batch(batch: DataFrame, batch_id: int, table: str, schema: str | None) -> None:
    """Append one micro-batch to the received table under its batch id."""
    spark = batch.sparkSession
    name = received_name(spark, table, schema)
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).select(RECEIVED_COLUMNS)
    with dynamic_partition_overwrite(spark):
        rows.write.insertInto(name, overwrite=True)


def received_sources(received: DataFrame) -> RawSources:
    """The received rows as the four raw tables, every column as text."""
    frames = []
    for table in RAW_TABLES:
        rows = received.where(F.col("source") == table)
        rest = [c for c in FEED_COLUMNS[table] if c != "account_id_hashed"]
        frames.append(rows.select("account_id_hashed", *[F.col(f).alias(c) for c, f in zip(rest, FIELDS)]).select(
            *FEED_COLUMNS[table]))
    return RawSources(*frames)


def _stream_run_id(spark: SparkSession, table: str, schema: str | None) -> str:
    """The received table's stream run id, creating the empty table first.

    Progress is stored under this run id, so it always belongs to the received
    rows it describes: a dropped table starts a fresh stream.
    """
    name = received_name(spark, table, schema)
    if not spark.catalog.tableExists(name):
        write_table(spark.createDataFrame([], RECEIVED_SCHEMA), table, spark, schema, partition_by=["batch_id"])
    for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect():
        if row[0] == RUN_ID_PROPERTY:
            return row[1]
    # No stream has begun on a table without a run id, so it can be given one.
    run_id = uuid.uuid4().hex
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{RUN_ID_PROPERTY}' = '{run_id}')")
    return run_id


def run_stream(spark: SparkSession, stream: DataFrame, name: str,
               handler: Callable[[DataFrame, int], None], received_table: str, schema: str | None) -> None:
    """Process everything available in micro-batches, then stop.

    Progress is kept in the shared checkpoint folder under the received
    table's token, so a later run resumes after the last committed batch.
    """
    configure(spark)
    run_id = _stream_run_id(spark, received_table, schema)
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", scratch_path(spark, f"streams/{name}-{run_id}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
