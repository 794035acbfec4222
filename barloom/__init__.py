"""Market-bar research on Spark: loading, features, labels, walk-forward models and their evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run on executors by value, so the package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
