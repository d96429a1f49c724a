"""Small NumPy routines that run inside Spark tasks, for the steps that SQL cannot express.

They are pickled by value with the calling task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
