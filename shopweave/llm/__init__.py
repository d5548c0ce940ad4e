"""Text corpus preparation for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Operators
that add columns overwrite existing columns of the same name and preserve the rest. ``jobs`` applies
each operator to a directory of tables. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
