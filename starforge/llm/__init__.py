"""Preparing text corpora for training: archives, filters, duplicates, mixing and shards."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside each job, so the
# package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
