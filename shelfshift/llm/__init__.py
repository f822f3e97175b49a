"""Text preprocessing for LLM training: filtering, deduplication, counting, search, mixing and packing.

A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
