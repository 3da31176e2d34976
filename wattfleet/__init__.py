"""Time-series analytics for fleets of three-phase electricity meters, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
