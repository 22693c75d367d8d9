"""Corpus preparation for LLM training: search, deduplication, scanning, scoring and packing.

Each operator has its own module, and `jobs` applies them to the tables in a folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
