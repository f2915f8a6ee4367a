"""Operators that prepare text, pages and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Python functions of this package travel to the executors with their code, so a cluster
# needs no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
