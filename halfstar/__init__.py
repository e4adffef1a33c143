"""Load, profile, split, model and serve movie ratings on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few helpers that run in Python tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
