"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing."""

import sys

from pyspark import cloudpickle

# Pickle the UDF code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
