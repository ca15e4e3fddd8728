"""Spark jobs that turn daily price bars into next-day predictions with explanations.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``models`` fits and
applies boosted trees, ``sources`` reads and writes tables, ``plans`` and ``streaming`` are the batch
and streaming jobs, and ``queries`` exposes each result as a single call on a folder of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize Python functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
