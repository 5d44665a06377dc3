"""Operators that prepare text for language-model training, each over whole Spark tables."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so these need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
