"""Prepare text corpora for language model training: filtering, deduplication, mixing and packing.

Each module provides one operator, which takes and returns DataFrames, and a job that runs it on a folder of Parquet
tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
