"""Operators that turn a text corpus into training data for language models.

Each operator selects only the columns it needs, so extra input columns cannot cause name
collisions. Null text is treated as an empty string, and rows with a null id are dropped.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
