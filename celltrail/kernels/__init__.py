"""NumPy kernels for the bounded-size blocks of rows that operators pass to their tasks.

The package is pickled by value with those tasks, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
