"""Text preprocessing for language-model training: filtering, deduplication, mixing, chat formatting and tokenising.

Operators take and return DataFrames. Document operators require `doc_id` and `text`, pass through all
other columns, and overwrite existing columns that share a name with their output. `jobs` applies them
to a directory of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
