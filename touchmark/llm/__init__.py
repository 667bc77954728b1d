"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. Each module defines one operator, which takes and returns
DataFrames; ``queries`` applies them to the tables in a source directory, and ``stages`` wraps five of them as
pipeline stages.
"""

import sys

from pyspark import cloudpickle

# Serialize functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
