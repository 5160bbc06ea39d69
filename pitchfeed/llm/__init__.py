"""Operators that turn a table of documents into training data for a language model.

A document is a row with an integer ``doc_id`` and a ``text``. Spark handles partitioning, joins and aggregation;
byte-level hashing and scoring run in NumPy inside each task, on one megabyte of text at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
