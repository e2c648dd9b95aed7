"""Operators that prepare text corpora for training language models.

Unless documented otherwise, operators read the `doc_id` and `text` columns and ignore all others,
regardless of name. Null text is treated as empty, and null IDs are passed through like any other ID.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
