"""Operators that prepare a text corpus for training language models.

Spark partitions, joins and groups the corpus. Within a task, NumPy processes chunks of about a
megabyte, so task memory usage depends on the longest document rather than on the corpus size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
