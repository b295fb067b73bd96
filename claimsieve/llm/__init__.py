"""Operators that turn raw documents into training data for language models.

This package depends on the rest of the library, but not vice versa. ``jobs`` applies each
operator to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
