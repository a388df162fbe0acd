"""Array operations that run inside Spark tasks on bounded batches.

These modules are pickled by value with each task, so executors do not need this package installed. They may
only import modules that are also pickled by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
