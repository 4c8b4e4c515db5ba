"""Text corpus preprocessing for language model training. Nothing else in reelkin depends on this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need reelkin installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
