"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with each task, so
executors need NumPy, PyArrow, pandas and xxhash, but don't need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
