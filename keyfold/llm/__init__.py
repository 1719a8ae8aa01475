"""Operators for preparing training text: filtering, deduplication, search, tokenising and scoring.

Functions of this package are sent to executors by value, so they need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
