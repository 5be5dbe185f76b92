"""Load crawled video-subscription catalogs and compare their providers, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few helpers that run in Python workers by value, so this package doesn't need to
# be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
