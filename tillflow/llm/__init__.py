"""Operators that turn a text corpus into training data for language models.

They read the ``doc_id`` and ``text`` columns. Null text is treated as empty, and empty input produces empty output.
All other columns are ignored or passed through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
