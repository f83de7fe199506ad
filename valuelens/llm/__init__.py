"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are shipped with their code, so that the workers
# need numpy, pyarrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
