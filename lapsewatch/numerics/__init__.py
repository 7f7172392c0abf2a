"""NumPy routines that run inside tasks, each on one Arrow batch or one group of bounded size.

They are sent to executors by value, so those need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
