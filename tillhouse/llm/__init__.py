"""Operators that prepare text for training language models: scoring, filtering, deduplication and packing.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators read only the columns they
need, so extra columns never cause name conflicts.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
