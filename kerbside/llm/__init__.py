"""Operators that prepare text and vectors for language-model training.

Each module holds one operator; :mod:`kerbside.llm.queries` applies them to
the stored tables.  The heavy work runs in Arrow batches inside Spark tasks;
the functions sent to the tasks are shipped with them, so executors need
only PySpark, NumPy and PyArrow (and the compression, hashing or regular
expression library that an operator names).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
