"""Rent modelling on Apache Spark: clean, split, train, calibrate, score, explain and monitor."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
# Their modules use postponed annotation evaluation to avoid also pickling the classes named in type hints.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
