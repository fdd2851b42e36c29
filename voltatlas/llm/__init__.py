"""Operators that prepare text corpora for training language models. `queries` applies each to its input table.

Operators read fixed column names, mostly ``doc_id`` and ``text``, and are unaffected by extra columns,
regardless of their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
