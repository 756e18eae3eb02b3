"""Row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL field inside a surrogate key, so the key is
# never NULL and stays stable with the widely used warehouse convention.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the fields as text, joined by '-'.

    A NULL field is replaced by ``SURROGATE_NULL`` before joining, since
    ``concat_ws`` would otherwise skip it.
    """
    parts = [F.coalesce(c.try_cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
