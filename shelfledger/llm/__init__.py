"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

The rest of the library does not depend on this package.

Unless documented otherwise, an operator returns each input row exactly once with all of its
columns, including duplicate rows and rows with nulls. An output column overwrites an input column
of the same name; no other column names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
