"""Operators that turn raw web text into training data for language models.

Every operator is a function from DataFrames to a DataFrame and names only the
columns it reads, so its input may carry any others.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the query: executors need the
# libraries these use, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
