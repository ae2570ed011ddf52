"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its NumPy kernels are pickled by value and
shipped with each task, so executors need NumPy and Arrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
