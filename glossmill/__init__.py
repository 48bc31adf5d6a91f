"""Vocabulary analytics on Spark: from fetched pages to word lists graded by difficulty."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers that run inside tasks by value, so that executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
