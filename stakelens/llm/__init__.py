"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null text
is treated as empty, ids may be null or duplicated, and each input row gets its own result.
Other columns pass through unchanged unless an output column of the same name replaces them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
