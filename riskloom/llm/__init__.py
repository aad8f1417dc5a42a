"""Operators that prepare a document corpus for language model training.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators
follow the contract below; see each module's docstring for additional guarantees.

- Null text is treated as empty, and texts are never truncated.
- Reports have one row per input row, including duplicates and rows with a null ``doc_id``. They
  contain only ``doc_id`` and the report columns, so other input columns cannot collide with them.
- Functions that return documents preserve all input columns, regardless of their names.
- An empty corpus produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
