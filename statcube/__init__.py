"""Ingest published statistics tables, analyse them and publish the results with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so the package does not have to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
