"""Operators that prepare text corpora for language-model training.

Each module holds one operator: DataFrames in, DataFrames out. Functions that
take ``(spark, location)`` run an operator over a whole stored table.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the Python workers with their code, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
