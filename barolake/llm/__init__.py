"""Operators that prepare a text corpus for training: extraction, filters, deduplication, mixing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need numpy and pyarrow but not barolake itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
