"""Account-lifecycle analytics on Spark.

From four raw tables of a bank's account creations, closures, reopenings and
daily transaction counts, the library builds typed staging views, account and
user dimensions, a daily snapshot of every account with running and rolling
activity, a reporting table, data-quality checks and a set of reports on top.
Every step is a plain DataFrame function built from Spark's own operators.
"""

from ledgerlens.options import RunOptions

__all__ = ["RunOptions"]
