"""Spark jobs that turn raw grid feeds into half-hourly forecasts of battery output."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
