"""Session settings the models rely on."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every entry point applies: days and instants are UTC, and adaptive
# execution may re-plan joins, coalesce partitions and split skewed ones.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the models need to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes a query's shuffle files as soon as it ends. Builds
    of many steps then need disk for one step at a time."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def writing_unsorted(spark: SparkSession, partitions: int = 64) -> Iterator[None]:
    """Within the block, a task that writes up to so many partitions of a table keeps
    their files open together instead of sorting its rows first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(key, "0")
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only when it is unset, as in a
    local session, a fresh folder under the system temp directory is created
    and registered, so local runs work too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="ledgerlens-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for an intermediate table inside the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, name)


def local_session(app_name: str = "ledgerlens", cores: str = "*", partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for command-line runs and tests (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_packaged_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, as ``--py-files`` would, however
    the application was started. The first call of an application sends it."""
    context = spark.sparkContext
    if context.applicationId in _packaged_applications:
        return
    package = Path(__file__).resolve().parent
    # The driver serves this file to executors for as long as it runs.
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="ledgerlens-package-")), "ledgerlens.zip")
    with zipfile.ZipFile(archive, "w") as file:
        for source in sorted(package.rglob("*.py")):
            file.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)
    _packaged_applications.add(context.applicationId)
