"""Reports, table maintenance and file exchange for a retail chain, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run on executors are serialized with their tasks.
# The package then only has to be importable on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
