"""Preparation of text corpora for training language models."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel with each Spark job, so that executors need
# no copy of it.
register_pickle_by_value(sys.modules[__name__])
