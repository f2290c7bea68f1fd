"""Spark-native monthly management reporting for a consumer lender.

From monthly loan snapshots, general-ledger lines and the sales managers' KPI
workbooks the package builds year-to-date profit-and-loss statements per sales
area (head-office amounts spread over the areas by allocation drivers),
financial and non-performing-loan ratios, manager KPI averages and scores, the
pivoted statement and the manager leaderboard, plus data-quality, portfolio and
streaming jobs around them.

Every fact is scanned once and reduced to small per-month totals before any
report month is joined in, so one plan serves a single month or a backfill.
"""

__all__ = ["config"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (pandas UDFs, small RDD lambdas) are
# shipped by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
