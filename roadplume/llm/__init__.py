"""Text corpus preparation for language-model training: filter, deduplicate, mix and tokenise.

Operators take and return DataFrames. Operators that add columns overwrite any input columns with
the same names and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
