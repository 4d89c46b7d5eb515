"""Customer and audience analytics as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
