"""Air-quality ingestion, features, models and forecasts for a station network, built on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used in tasks are serialised with their closures and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
