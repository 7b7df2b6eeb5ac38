"""Executor-side numpy and Arrow kernels that process bounded batches. Spark handles partitioning and shuffling."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
