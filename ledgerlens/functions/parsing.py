"""Safe casts of raw columns.

Raw tables may deliver any column as text or as a typed value. These helpers
take the DataFrame's field type into account and never raise: a value that does
not read as the target type becomes NULL and its row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted instant text, after trimming white space: a date, a space or T, a
# time, an optional fraction, then optionally Z or an offset; no offset is UTC.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# Accepted date text: YYYY-MM-DD.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Accepted integer text: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?\d+$"

_EDGE_SPACE = r"^\s+|\s+$"


def _field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def trimmed(col: Column) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def as_text(df: DataFrame, name: str) -> Column:
    """The column as text, unchanged when it already is text."""
    col = F.col(name)
    if isinstance(_field_type(df, name), T.StringType):
        return col
    return col.try_cast("string")


def is_valid_instant_text(col: Column) -> Column:
    """True when text spells an instant in the accepted form (not its range)."""
    return trimmed(col).rlike(INSTANT_PATTERN)


def instant_from_text(col: Column) -> Column:
    """Parse instant text strictly; impossible dates or times give NULL."""
    text = trimmed(col)
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def as_instant(df: DataFrame, name: str) -> Column:
    """The column as a UTC instant (``timestamp``)."""
    kind = _field_type(df, name)
    col = F.col(name)
    if isinstance(kind, T.TimestampType):
        return col
    if isinstance(kind, (T.TimestampNTZType, T.DateType)):
        return col.cast("timestamp")
    if isinstance(kind, T.StringType):
        return instant_from_text(col)
    return F.lit(None).cast("timestamp")


def as_date(df: DataFrame, name: str) -> Column:
    """The column as a UTC date; date text must be YYYY-MM-DD."""
    kind = _field_type(df, name)
    col = F.col(name)
    if isinstance(kind, T.DateType):
        return col
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(col)
    if isinstance(kind, T.StringType):
        text = trimmed(col)
        return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    return F.lit(None).cast("date")


def as_long(df: DataFrame, name: str) -> Column:
    """The column as a 64-bit integer; only integer text is read."""
    kind = _field_type(df, name)
    col = F.col(name)
    if isinstance(kind, T.LongType):
        return col
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType)):
        return col.cast("long")
    if isinstance(kind, T.StringType):
        text = trimmed(col)
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
    if isinstance(kind, (T.DecimalType, T.FloatType, T.DoubleType)):
        return F.when(col == F.floor(col), col.try_cast("long"))
    return F.lit(None).cast("long")
