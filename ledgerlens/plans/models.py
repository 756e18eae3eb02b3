"""The eight models of one build, sharing one set of options."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.options import RunOptions
from ledgerlens.plans import marts
from ledgerlens.plans.staging import Staged, stage
from ledgerlens.sources import RawSources, read_sources


class ModelSet:
    """Lazily built models over one set of raw tables and one resolved as_of.

    Each property is a DataFrame plan; nothing runs until an action. Models
    that read other models reuse the same plan objects.
    """

    def __init__(self, raw: RawSources, options: RunOptions = RunOptions()):
        self.raw = raw
        self.options = options.resolved()

    @classmethod
    def load(cls, spark: SparkSession, location: str, options: RunOptions = RunOptions()) -> "ModelSet":
        return cls(read_sources(spark, location), options)

    @property
    def spark(self) -> SparkSession:
        return self.raw.account_created.sparkSession

    @cached_property
    def staged(self) -> Staged:
        return stage(self.raw, dedupe_reopened=self.options.dedupe_reopened)

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return marts.dim_accounts(self.staged, self.options)

    @cached_property
    def snapshot(self) -> DataFrame:
        return marts.fct_accounts_snapshot_day(self.staged, self.options)

    @cached_property
    def snapshot_spans(self) -> DataFrame:
        return marts.snapshot_spans(self.staged, self.options)

    @cached_property
    def dim_users(self) -> DataFrame:
        return marts.dim_users(self.staged, self.snapshot)

    @cached_property
    def accounts_daily(self) -> DataFrame:
        return marts.reporting_snapshot(self.staged, self.options)

    def with_options(self, **changes) -> "ModelSet":
        return ModelSet(self.raw, self.options.with_(**changes))
