"""Prepare a text corpus for training a language model: scan, score, deduplicate, decontaminate, pack and store.

`jobs.py` applies each operator to a data folder. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
