"""Operators that prepare text, pages and conversations as language-model training data.

Spark sends this package's task functions to executors whole, so a cluster
needs the third-party libraries installed on its machines, but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
