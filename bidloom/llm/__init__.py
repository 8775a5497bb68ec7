"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as
empty and long text is never truncated. Every row is a document, even if its id is null or duplicated. Extra columns
do not affect processing, regardless of their names, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
