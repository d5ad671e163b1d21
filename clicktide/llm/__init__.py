"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and sharding."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
