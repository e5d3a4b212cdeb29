"""Spark jobs for sales territories, CRM migrations, role hierarchies, forecasts and titles."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions that run in Python workers are pickled by value with their tasks, so executors
# need NumPy, pandas and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
