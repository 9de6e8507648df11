"""Feature engineering and default-risk scoring for loan histories, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run on Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
