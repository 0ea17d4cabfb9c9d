"""Football game features, win models and betting-market analysis on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that tasks can use the NumPy helpers without installing them on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
