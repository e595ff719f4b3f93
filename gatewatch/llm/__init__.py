"""Operators that turn raw text into training data for language models.

Each operator's docstring lists its required input columns, such as ``doc_id`` and ``text``. Extra
columns never cause name collisions: an operator either drops them or passes them through, and its
output columns overwrite any input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
