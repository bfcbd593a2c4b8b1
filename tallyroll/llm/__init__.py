"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a folder. Nothing else in the library imports this subpackage.

Python functions of this subpackage travel to the executors with the job that
uses them, so the library needs to be installed only where the job starts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
