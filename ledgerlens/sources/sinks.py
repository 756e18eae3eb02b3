"""Publishing models: staging models as views, marts as fully replaced tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, alias: str) -> DataFrame:
    """Publish a model as a session view; no rows are computed."""
    df.createOrReplaceTempView(alias)
    return df


def resolve_schema(spark: SparkSession, schema: str | None = None) -> str:
    """The target schema: a given name trimmed of white space, else the default."""
    if schema is None:
        return spark.catalog.currentDatabase()
    return schema.strip()


def write_table(df: DataFrame, alias: str, spark: SparkSession | None = None,
                schema: str | None = None, partition_by: list[str] | None = None) -> str:
    """Replace a whole table with the DataFrame's rows and return its name.

    The rows go to a folder of their own, under a table name of their own; the
    old table is dropped and the name switched only when they are complete. A
    run that was stopped leaves at most an unused folder, and a rerun leaves the
    same table as one clean run.
    """
    spark = spark or df.sparkSession
    target_schema = resolve_schema(spark, schema)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target_schema}`")
    name = f"`{target_schema}`.`{alias}`"
    new_alias = f"{alias}__new"
    new_name = f"`{target_schema}`.`{new_alias}`"
    database = spark.catalog.getDatabase(target_schema).locationUri
    folder = f"{database.rstrip('/')}/{alias}-{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite").format("parquet").option("path", folder)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(new_name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new_name} RENAME TO {name}")
    return name
